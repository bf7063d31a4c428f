"""Tests for HTML-to-text rendering. The malformed markup is synthetic."""

import html
import random
import re
from itertools import groupby, zip_longest

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.html_text.extraction import extract_text
from tapehouse.llm.html_text.rendering import PageLayout, render
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    with_clashing_columns,
)
from tests.support import read_input, collect_rows

TAG_NAMES = (
    "a b br caption dd div dl h1 h2 li ol p pre svg table tbody td th tr ul".split()
)
TAGS = st.sampled_from(
    [f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")]
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<h1>T</h1><p>a\n  <b>b </b> c<p>d<br>e", "T\n\na b c\n\nd\ne"),
        ("<b><p>a</b>b<div>c</div><div>d</div>", "ab\n\nc\nd"),
        ("un<i>bro</i>ken &amp;lt; &#233;&nbsp; 1 < 2", "unbroken &lt; é\xa0 1 < 2"),
        ("<pre>\n a\r\n\r\n  b</pre>c", " a\n\n  b\n\nc"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            "ac",
        ),
        ('<p hidden>a<p style="x:y; DISPLAY: none">b<p title="a>b">c', "c"),
        ('<p style="visibility:hidden">a<b style="visibility: visible">b</b>', "b"),
        ("<template><p>a</template><dialog>b</dialog><dialog open>c</dialog>", "c"),
        ("<svg><title/><text>a</text></svg>b", "ab"),
        (
            "<ul><li>a<ol start=9><li>b<br>c<li><p>d</ol><li>e</ul>",
            "- a\n  9. b\n     c\n  10. d\n\n- e",
        ),
        ("<ol reversed><li>a<li hidden>x<li value=7>b</ol>", "3. a\n7. b"),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>", "a\n  b\nc\n\n  d"),
        (
            "<table><th>name<th>n<tr><td>é<td>1000<tr><td>中文<td>2",
            "name | n\né    | 1000\n中文 | 2",
        ),
        (
            "<table><tr><td rowspan=2>aa<td>b<tr><td>c<tr><td colspan=2>wide",
            "aa | b\n   | c\nwide",
        ),
        (
            "<table><caption>c<td>a<br>bb<td><table><td>x<td>y</table>",
            "c\na  | x | y\nbb",
        ),
        ("<div><table><td>a</div><td>b</table>c", "a | b\n\nc"),
        ('a</p>b</span><a href="cut', "a\n\nb"),
        ("<details>a<summary>b</summary><p>c<summary>d</summary></details>e", "b\ne"),
        ("<details open><summary>a</summary>b</details>", "a\nb"),
        ("<body hidden><p>a", ""),
        ('<html style="visibility:hidden">a<p style="visibility:visible">b', "b"),
        ('Name<input value="A&amp;B"><input type=submit value=Go>', "Name A&B Go"),
        (
            "a<input type=HIDDEN value=b><input type=password value=c><input hidden value=d>",
            "a",
        ),
        ("<ol type=a start=26><li>x<li>y</ol>", "z. x\naa. y"),
        (
            "<ol type=I start=0><li>x<li value=1994>y<li type=i>z",
            "0. x\nMCMXCIV. y\nmcmxcv. z",
        ),
        ("a<script>never closed", "a"),
        (f"&#{'9' * 5000};", "�"),
    ],
)
def test_renders_expected_text(page, text):
    assert render(page) == text


@given(st.lists(TAGS, max_size=30))
def test_malformed_html_preserves_visible_words(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div><b>", "<ul><li>", "<p></i>", "<table><td>"])
def test_renders_deeply_nested_html(opening):
    assert render(opening * 20_000 + "deep").endswith("deep")


@pytest.mark.parametrize("wide", ["word " * 40, "x" * 200, "x" * 2_500])
@pytest.mark.parametrize("cell_width", [80, None])
def test_wide_cell_preserves_column_alignment(wide, cell_width):
    text = render(f"<table><tr><td>{wide}<td>1<tr><td>b<td>2", PageLayout(cell_width))
    (separator_index,) = {line.index("|") for line in text.split("\n") if "|" in line}
    assert re.sub(r"[\s|12]", "", text) == wide.replace(" ", "") + "b"
    assert separator_index <= 81 or cell_width is None or " " not in wide


def test_max_indent_can_be_disabled():
    lines = render("<ul><li>a" * 300, PageLayout(max_indent=None)).split("\n")
    assert lines == ["  " * depth + "- a" for depth in range(300)]


def html_nodes(rng, depth=0):
    """Generate random nodes: words and (tag, is_hidden, parts) elements.

    Each part is a list of child nodes.
    """
    nodes = [f"w{rng.randrange(10 ** rng.randrange(1, 5))}"]
    for tag in rng.choices(
        ["div", "p", "blockquote", "ul", "ol", "table", ""], k=3 - depth
    ):
        parts = [
            html_nodes(rng, depth + 1) for _ in range({"table": 4, "ol": 2}.get(tag, 1))
        ]
        nodes.append(
            (tag, rng.random() < 0.2, [["p"]] if tag == "p" else parts) if tag else "v"
        )
    return rng.sample(nodes, len(nodes))


def render_html(nodes):
    def render_element(tag, is_hidden, parts):
        child_tags = {
            "table": ["<tr><td>", "<td>"] * 2,
            "ul": ["<li>"],
            "ol": ["<li>"] * 2,
        }
        inner_html = "".join(
            start_tag + render_html(part)
            for start_tag, part in zip(child_tags.get(tag, [""]), parts)
        )
        return f"<{tag}{' hidden' * is_hidden}>{inner_html}</{tag}>"

    return "".join(
        f" {node}\n" if isinstance(node, str) else render_element(*node)
        for node in nodes
    )


def as_lines(nodes):
    """Render nodes to text lines, omitting blank ones (recursive reference implementation)."""

    def apply_hanging_indent(marker, lines):
        return [
            (" " * len(marker) if n else marker) + line for n, line in enumerate(lines)
        ]

    def render_block(tag, parts):
        if tag == "table":
            width = max(map(len, parts[0] + parts[2]))
            pairs = [
                *zip_longest(*parts[:2], fillvalue=""),
                *zip_longest(*parts[2:], fillvalue=""),
            ]
            return [
                f"{left:{width}} | {right}" if right else left for left, right in pairs
            ]
        markers = {"ul": ["- "], "ol": ["1. ", "2. "], "blockquote": ["  "]}.get(
            tag, [""]
        )
        return [
            line
            for marker, part in zip(markers, parts)
            for line in apply_hanging_indent(marker, part)
        ]

    lines, visible_nodes = [], [
        node for node in nodes if isinstance(node, str) or not node[1]
    ]
    for is_word, group in groupby(visible_nodes, lambda node: isinstance(node, str)):
        if is_word:
            lines.append(" ".join(group))
        else:
            lines += [
                line
                for tag, _, parts in group
                for line in render_block(tag, [*map(as_lines, parts)])
            ]
    return lines


def with_plain_cells(nodes, in_cell=False):
    """Drop all elements except divs from table cells.

    Blank lines within a cell would misalign it with the adjacent cell.
    """
    return [
        (
            node
            if isinstance(node, str)
            else (
                *node[:2],
                [
                    with_plain_cells(part, in_cell or node[0] == "table")
                    for part in node[2]
                ],
            )
        )
        for node in nodes
        if isinstance(node, str) or not in_cell or node[0] == "div"
    ]


def test_generated_pages_match_reference_renderer():
    for seed in range(300):
        nodes = with_plain_cells(html_nodes(random.Random(seed)))
        assert [*filter(None, render(render_html(nodes)).split("\n"))] == as_lines(
            nodes
        ), seed


def test_sample_pages_preserve_visible_words_in_order(spark, sample_dir):
    texts = {
        row["page_id"]: row["text"]
        for row in collect_rows(queries.page_texts(spark, sample_dir))
    }
    for page in read_input(sample_dir, "pages"):
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", "", page["html"]).replace(
            "<li>", " - "
        )
        assert (
            texts[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", body)).split()
        )


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a")]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    actual = collect_rows(extract_text(pages_df))
    assert [row["text"] for row in actual] == ["", "", "a", "a"]
    assert_clashing_columns_passed_through(actual)
    assert collect_rows(extract_text(pages_df.limit(0))) == []
