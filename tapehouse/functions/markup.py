"""Extract elements from well-nested HTML using regular expressions that run in the JVM.

`preprocess_html` first annotates each tag with its depth among tags of the same name:
`<div@0>...</div@0>`. An element then ends at the next end tag with the same name and depth,
regardless of nesting. Elements are represented as strings: the start tag followed by the content.
Attributes must be double-quoted. Possessive quantifiers prevent backtracking on malformed pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let
from tapehouse.functions.text import strip

# HTML entities in decoding order: the ampersand comes last, so nothing is decoded twice.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}

_VOID_TAG_NAMES = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_NAME_END = r"(?![\w-])"
_TAG_REST = r'(?:[^>"]++|"[^"]*+")*+>'
_ANY_TAG = rf"</?[a-zA-Z!]{_TAG_REST}"
_TAG_NAME = r"[a-z][\w-]*+"
_PAIRED_TAG = rf"</?(?!(?:{_VOID_TAG_NAMES}){_NAME_END}){_TAG_NAME}{_TAG_REST}(?<!/>)"


def build_selector(
    tag_names: str, css_class: str | None = None, href: str | None = None
) -> str:
    """Build a start-tag regex from '|'-separated tag names and optional class and href patterns."""
    pattern = f"<(?:{tag_names}){_NAME_END}"
    if css_class is not None:
        pattern += rf'(?={_attribute_prefix_pattern("class")}(?:[^"]*\s)?(?-i:{css_class})[\s"])'
    if href is not None:
        pattern += rf'(?={_attribute_prefix_pattern("href")}[^"]*?(?-i:{href}))'
    return pattern


def _attribute_prefix_pattern(attribute_name: str) -> str:
    return (
        rf'(?:(?!\s{attribute_name}\s*=)(?:[^>"]|"[^"]*+"))*+\s{attribute_name}\s*=\s*"'
    )


LINK_SELECTOR = build_selector("a", href="")


def _element_pattern(group: str) -> str:
    """Build a regex for a non-void element up to its end tag; `group` captures name and depth."""
    start_tag = rf"<(?<{group}>{_TAG_NAME}@-?\d++){_TAG_REST}"
    return rf"{start_tag}(?:[^<]++|<(?!/\k<{group}>{_NAME_END}))*+"


def _selectors_pattern(selectors: tuple[str, ...]) -> str:
    return f"(?=(?:{'|'.join(selectors)})){_element_pattern('name')}"


def preprocess_html(html: Column | str) -> Column:
    """Strip comments, scripts and styles, and annotate each paired tag with its depth."""
    cleaned = F.regexp_replace(
        html, r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)", ""
    )
    segment_pattern = f"(?i){_PAIRED_TAG}(?:[^<]++|(?!{_PAIRED_TAG})(?:{_ANY_TAG}|<))*+"
    tags = F.transform(
        F.regexp_extract_all(cleaned, F.lit(segment_pattern), 0), _build_tag_struct
    )
    return F.array_join(let(F.sort_array(tags), _annotate_tag_depths), "")


def _build_tag_struct(piece: Column, place: Column) -> Column:
    """Wrap a tag and its trailing text in a struct that sorts by tag name, then position."""
    name = F.lower(F.regexp_extract(piece, r"[\w-]+", 0))
    return F.struct(name.alias("name"), place.alias("place"), piece.alias("piece"))


def _annotate_tag_depths(by_name: Column) -> Column:
    """Annotate each tag with its depth and return the segments in document order.

    Depth is the number of preceding start tags minus preceding end tags. It is derived from the
    tag's overall rank and its rank among tags of the same kind (start or end).
    """
    ranked_tags = F.transform(by_name, lambda tag, rank: tag.withField("rank", rank))

    def annotate_tags(is_closing: bool) -> Column:
        def add_depth(tag: Column, rank_in_kind: Column) -> Column:
            balance = 2 * rank_in_kind - tag["rank"]
            depth = -balance - 1 if is_closing else balance
            insert_pos = F.length(tag["name"]) + (3 if is_closing else 2)
            segment = F.overlay(
                tag["piece"], F.concat(F.lit("@"), depth), insert_pos, 0
            )
            return F.struct(tag["place"], segment.alias("piece"))

        tags = F.filter(
            ranked_tags, lambda tag: tag["piece"].startswith("</") == is_closing
        )
        return F.transform(tags, add_depth)

    return F.sort_array(F.concat(annotate_tags(False), annotate_tags(True)))["piece"]


def find_elements(html: Column | str, *selectors: str) -> Column:
    """Return all elements matching any selector, including nested ones, in document order."""
    return F.regexp_extract_all(
        html, F.lit(f"(?i)(?=({_selectors_pattern(selectors)}))"), 1
    )


def first(html: Column | str, *selectors: str) -> Column:
    """Return the first element matching any selector, or null."""
    return F.regexp_substr(html, F.lit(f"(?i){_selectors_pattern(selectors)}"))


def has_element(html: Column | str, selector: str) -> Column:
    """Check whether any element matches the selector."""
    return F.regexp_like(html, F.lit(f"(?i){selector}"))


def matches_selector(element: Column | str, selector: str) -> Column:
    """Check whether the element itself matches the selector."""
    return has_element(element, rf"\A{selector}")


def parents(html: Column | str, selector: str) -> Column:
    """Return all elements with a direct child that matches the selector."""
    sibling = f"[^<]++|(?!{selector})(?:{_element_pattern('sibling')}</|<(?!/))"
    has_child = f"(?=<[a-z]{_TAG_REST}(?:{sibling})*+{selector})"
    return F.regexp_extract_all(
        html, F.lit(f"(?i){has_child}(?=({_element_pattern('name')}))"), 2
    )


def children(element: Column | str, selector: str) -> Column:
    """Return the element's direct children that match the selector."""
    all_children = F.regexp_extract_all(
        element, F.lit(rf"(?i)(?!\A){_element_pattern('name')}"), 0
    )
    return F.filter(all_children, lambda child: matches_selector(child, selector))


def add_link_positions(html: Column, attribute_name: str) -> Column:
    """Add an attribute to each link with its zero-based position in the document."""

    def add_position(piece: Column, index: Column) -> Column:
        position_attr = F.format_string(f' {attribute_name}="%d"', index - 1)
        return F.when(index == 0, piece).otherwise(F.concat(position_attr, piece))

    after_link_name = r"(?=\s)(?<=\d)(?<=<[aA]@-?\d{1,10})"
    return F.array_join(F.transform(F.split(html, after_link_name), add_position), "")


def get_attribute(element: Column | str, name: str) -> Column:
    """Return the decoded value of an attribute on the element's start tag, or '' if absent."""
    return decode(
        F.regexp_extract(
            element, rf'(?i)\A<{_attribute_prefix_pattern(name)}([^"]*)"', 1
        )
    )


def text(element: Column | str) -> Column:
    """Extract an element's text by removing tags, decoding entities and trimming whitespace."""
    return strip(decode(F.regexp_replace(element, _ANY_TAG, "")))


def decode(encoded: Column) -> Column:
    """Decode the HTML entities listed in `ENTITIES`."""
    for entity, character in ENTITIES.items():
        encoded = F.replace(encoded, F.lit(entity), F.lit(character))
    return encoded
