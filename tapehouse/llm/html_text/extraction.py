"""Extract visible text from a DataFrame of HTML pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import limit_arrow_batches, sanitize_text
from tapehouse.llm.html_text.rendering import PageLayout, render


def extract_text(
    pages: DataFrame, html_col: str = "html", layout: PageLayout = PageLayout()
) -> DataFrame:
    """Add a `text` column with each page's visible text, including menus and footers.

    Block elements get their own lines, and paragraphs are separated by a blank line. List items
    are prefixed with a dash or number and indented by depth; table cells are padded into columns.
    Scripts, styles, comments, the title, closed details and anything hidden by an attribute or
    inline style are omitted. Style sheets are ignored.

    Null and empty pages produce an empty string. Malformed or truncated markup is repaired much as
    a browser would, with no limit on length or nesting depth. All rows are kept, including
    duplicates. Other columns pass through, and an existing `text` column is overwritten. No shuffle
    is required.
    """
    limit_arrow_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def render_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render(html, layout) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", render_pages(sanitize_text(html_col)))
