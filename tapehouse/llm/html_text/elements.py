"""HTML element categories, based on the parsing and rendering sections of the HTML standard."""


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
LISTS = _name_set("dir menu ol ul")
CELLS = _name_set("td th")
ROW_GROUPS = _name_set("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | _name_set("caption colgroup tr")
FOREIGN_ELEMENTS = _name_set("math svg")
VOID = _name_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
# Content is treated as text up to the matching end tag, even if it looks like markup.
RAW_TEXT = _name_set("iframe noembed noframes noscript script style textarea title xmp")
# Implied on every page. The head needs no hiding, as its child elements are not rendered anyway.
DOCUMENT_STRUCTURE = _name_set("body head html")
NON_RENDERED = (RAW_TEXT - _name_set("textarea xmp")) | _name_set(
    "annotation audio canvas datalist defs desc metadata rp template video"
)
# Input types whose value is not displayed.
NON_TEXT_INPUT_TYPES = _name_set(
    "checkbox color file hidden image password radio range"
)
PREFORMATTED = _name_set("listing pre textarea xmp")
# Blocks with a margin are separated by a blank line, and other blocks by a single line break.
SPACED_BLOCKS = (
    HEADINGS | LISTS | _name_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = (
    SPACED_BLOCKS
    | TABLE_PARTS
    | _name_set(
        """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav optgroup option search section summary"""
    )
)

# Scope boundaries: a tag inside one cannot close an element outside it, except for table tags.
SCOPES = CELLS | _name_set("caption object table template")
INLINE_SCOPES = SCOPES | BLOCKS
_ITEM_SCOPES = SCOPES | LISTS | _name_set("dl")
_TABLE_SCOPES = _name_set("table template")
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": (_name_set("a"), INLINE_SCOPES),
    "li": (_name_set("li"), _ITEM_SCOPES),
    "option": (_name_set("option"), SCOPES),
    "optgroup": (_name_set("optgroup option"), SCOPES),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPES),
    **dict.fromkeys(_name_set("dd dt"), (_name_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(_name_set("rp rt"), (_name_set("rp rt"), _name_set("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | _name_set("caption colgroup"), _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUPS | _name_set("caption colgroup"), (TABLE_PARTS, _TABLE_SCOPES)
    ),
}
# Maps an end tag to its scope boundaries. Tags not listed here default to `INLINE_SCOPES`.
END_TAG_SCOPES = {
    **dict.fromkeys(
        BLOCKS | FOREIGN_ELEMENTS | NON_RENDERED | _name_set("button select"), SCOPES
    ),
    "li": _ITEM_SCOPES,
    "object": SCOPES - _name_set("object"),
    "template": _name_set(""),
    "table": _name_set("template"),
    **dict.fromkeys(TABLE_PARTS, _TABLE_SCOPES),
}
