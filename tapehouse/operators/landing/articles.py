"""Parse articles from the payloads of the six news feeds.

Every parser returns one row per run date and article, including the `LINEAGE_COLUMNS`.
An article's ID is the MD5 hash of its URL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions import markup, variants
from tapehouse.functions.dates import (
    LOCAL_OFFSET,
    to_local_time,
    format_local_iso,
    local_text_to_iso,
)
from tapehouse.functions.evaluation import evaluate_once
from tapehouse.functions.markup import LINK_SELECTOR, build_selector
from tapehouse.functions.text import (
    WHITESPACE,
    WORD_CHARACTER,
    resolve_root_relative_link,
    resolve_non_http_link,
    classify_by_keywords,
    normalize_whitespace,
    empty_if_null,
)
from tapehouse.operators.payloads import (
    each,
    explode_json_records,
    filter_by_kind,
    extract_html_pages,
)
from tapehouse.operators.ranking import keep_first

# Russian month names as they are written in dates, January to December.
GENITIVE_MONTHS = (
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
)
# Legal act types in priority order (decree, order, law, code), followed by the fallback type.
ACT_TYPES = ("постановление", "приказ", "закон", "кодекс")
DEFAULT_ACT_TYPE = "акт"

EXCHANGE_ARTICLE_PATH = "/news/show/"
MESSAGE_TITLE_LENGTH = 200
MESSAGE_DESCRIPTION_LENGTH = 500

LINEAGE_COLUMNS = ["fetched_at", "payload_id", "position"]

_RSS_SCHEMA = """
    rss array<struct<channel: array<struct<item: array<struct<
        title: array<string>, link: array<string>,
        pubDate: array<string>, description: array<string>
    >>>>>>,
    closed boolean
"""
# Content that XML allows around the root element: whitespace, comments and processing instructions.
_XML_MISC = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"
_XML_DOCTYPE = r"<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>"
_RSS_START = (
    rf"(?s)\A\x{{FEFF}}?({_XML_MISC}(?:{_XML_DOCTYPE}{_XML_MISC})?)(?=<rss[\s>])"
)
_RSS_END = rf"(?s)</rss\s*>{_XML_MISC}\z"


def rss_articles(payloads: DataFrame) -> DataFrame:
    """Parse per-ticker RSS feeds. An article listed under several tickers keeps the first one.

    Spark's XML reader stops at the end of the root element, so each feed is wrapped in an outer
    root to force validation of the whole document. It must contain exactly one `rss` element.
    """
    xml_options = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}
    prefixed_xml = F.regexp_replace("body", _RSS_START, "$1<payload>")
    wrapped_xml = F.concat(prefixed_xml, F.lit("<closed>true</closed></payload>"))
    feeds = (
        filter_by_kind(payloads, "rss")
        .filter(F.col("body").rlike(_RSS_START) & F.col("body").rlike(_RSS_END))
        .withColumn(
            "xml", evaluate_once(F.from_xml(wrapped_xml, _RSS_SCHEMA, xml_options))
        )
        .filter(F.col("xml.closed") & (F.size("xml.rss") == 1))
    )
    channels = F.get("xml.rss", 0)["channel"]
    items = each(feeds, F.flatten(F.array_compact(channels["item"])), "item")
    link = F.get("item.link", 0)
    columns = {
        "ticker": F.col("subject"),
        "title": F.get("item.title", 0),
        "link": link,
        "pub_date": F.get("item.pubDate", 0),
        "description": F.get("item.description", 0),
    }
    return _deduplicate_per_day(
        items.filter(link != ""), columns, address="link", keep=F.asc
    )


def card_articles(payloads: DataFrame) -> DataFrame:
    """Parse the article cards of a paginated news site.

    The title comes from a card's heading or link, and timestamps are in local time.
    """
    cards = (
        each(
            extract_html_pages(payloads, "card_list"),
            markup.find_elements("page", build_selector("article")),
            "card",
        )
        .withColumn(
            "title",
            evaluate_once(
                markup.text(
                    markup.first("card", build_selector("h2|h3"), LINK_SELECTOR)
                )
            ),
        )
        .withColumn(
            "href",
            evaluate_once(
                markup.get_attribute(markup.first("card", LINK_SELECTOR), "href")
            ),
        )
        .withColumn(
            "stamp",
            empty_if_null(
                markup.text(markup.first("card", build_selector("time|span")))
            ),
        )
    )
    columns = {
        "source": F.lit("cards"),
        "title": F.col("title"),
        "url": resolve_non_http_link(F.col("href"), "page_url"),
        "pub_date": F.coalesce(
            local_text_to_iso(F.col("stamp"), "dd.MM.yyyy '·' HH:mm"), "stamp"
        ),
        "language": F.lit("ru"),
    }
    return _deduplicate_per_day(
        cards.filter((F.col("title") != "") & (F.col("href") != "")), columns
    )


def exchange_articles(payloads: DataFrame) -> DataFrame:
    """Parse the exchange's article links, reading each timestamp from the link's parent element."""
    link_selector = build_selector("a", href=EXCHANGE_ARTICLE_PATH)
    page = markup.add_link_positions(F.col("page"), "data-place")
    raw_timestamp = F.regexp_substr(
        markup.text("holder"), F.lit(rf"\d\d\.\d\d\.\d\d{WHITESPACE}+\d\d:\d\d")
    )
    links = (
        extract_html_pages(payloads, "link_list")
        .withColumn("holder", F.explode(markup.parents(page, link_selector)))
        .withColumn("stamp", raw_timestamp)
        .withColumn("link", F.explode(markup.children("holder", link_selector)))
        .withColumn("position", markup.get_attribute("link", "data-place").cast("int"))
    )
    # The listing uses two-digit years, so insert the century.
    full_timestamp = F.overlay(normalize_whitespace("stamp"), F.lit("20"), 7, 0)
    columns = {
        "source": F.lit("exchange"),
        "title": markup.text("link"),
        "url": resolve_root_relative_link(
            markup.get_attribute("link", "href"), "page_url"
        ),
        "pub_date": _coalesce_with_run_date(
            local_text_to_iso(full_timestamp, "dd.MM.yyyy HH:mm"), "stamp"
        ),
        "language": F.lit("ru"),
    }
    return _deduplicate_per_day(links.filter(columns["title"] != ""), columns)


def section_articles(payloads: DataFrame) -> DataFrame:
    """Parse articles from section pages, forward-filling dates in page order.

    Archive pages put the date inside the first article of a day, front pages in a header above it.
    """
    article_selector = build_selector("article")
    pages = extract_html_pages(payloads, "section_list").withColumn(
        "is_archive", markup.has_element("page", build_selector("article", "paged"))
    )
    blocks = each(
        pages,
        markup.find_elements("page", article_selector, build_selector("h2")),
        "block",
    )

    is_article = markup.matches_selector("block", article_selector)
    inner_date = markup.text(markup.first("block", build_selector("div", "date")))
    header = markup.text("block")
    is_date_header = (
        ~is_article
        & ~markup.has_element("block", LINK_SELECTOR)
        & F.isnotnull(_parse_long_date(header))
    )
    block_date = F.when(F.col("is_archive"), F.when(is_article, inner_date)).when(
        is_date_header, header
    )
    headings = F.array_join(markup.find_elements("block", build_selector("h2|h3")), "")
    page_window = Window.partitionBy("payload_id").orderBy("position")
    dated_df = blocks.withColumns(
        {
            "stated": block_date,
            "link": F.when(is_article, markup.first(headings, LINK_SELECTOR)),
        }
    ).withColumn("stamp", F.last("stated", ignorenulls=True).over(page_window))

    columns = {
        "source": F.lit("sections"),
        "title": markup.text("link"),
        "url": markup.get_attribute("link", "href"),
        "pub_date": _coalesce_with_run_date(_parse_long_date(F.col("stamp")), "stamp"),
        "language": F.lit("en"),
    }
    return _deduplicate_per_day(
        dated_df.filter((columns["title"] != "") & (columns["url"] != "")), columns
    )


def legal_acts(payloads: DataFrame) -> DataFrame:
    """Parse legal register listings, deriving each act's date and type from its Russian description."""
    containers = markup.find_elements("page", build_selector("div", "post_holder"))
    headings = F.array_join(markup.find_elements("holder", build_selector("h4")), "")
    acts = (
        each(extract_html_pages(payloads, "legal_list"), containers, "holder")
        .withColumn("link", evaluate_once(markup.first(headings, LINK_SELECTOR)))
        .withColumn(
            "description",
            empty_if_null(markup.text(markup.first("holder", build_selector("p")))),
        )
        .withColumn("wording", F.lower("description"))
    )
    description_lower = F.col("wording")
    columns = {
        "source": F.lit("legal"),
        "source_type": F.lit("legal"),
        "title": markup.text("link"),
        "url": resolve_root_relative_link(
            markup.get_attribute("link", "href"), "page_url"
        ),
        "description": F.col("description"),
        "pub_date": _coalesce_with_run_date(_parse_adoption_date(description_lower)),
        "doc_type": classify_by_keywords(
            description_lower, {name: [name] for name in ACT_TYPES}, DEFAULT_ACT_TYPE
        ),
        "is_new": markup.has_element("holder", build_selector("span", "status_new")),
    }
    return _deduplicate_per_day(acts.filter(F.isnotnull("link")), columns)


def channel_articles(payloads: DataFrame, history: bool = False) -> DataFrame:
    """Parse chat messages posted on the run date in local time, or on any date if `history` is set."""
    messages = explode_json_records(
        payloads, "channel", variants.records("body"), "message"
    ).withColumns(
        {
            "id": variants.text("message", "$.id"),
            "text": variants.text("message", "$.message"),
            "posted": variants.text("message", "$.date").try_cast("timestamp"),
        }
    )
    messages = messages.dropna(subset=["id", "posted"]).filter(
        F.col("text").rlike(f"[^{WHITESPACE}]")
    )
    if not history:
        messages = messages.filter(
            to_local_time(F.col("posted")).cast("date") == F.col("run_date")
        )
    cyrillic_count = F.length(F.regexp_replace("text", r"[^\u0400-\u04FF]+", ""))
    columns = {
        "source": F.col("subject"),
        "title": F.substring("text", 1, MESSAGE_TITLE_LENGTH),
        "url": F.concat_ws("/", "url", "id"),
        "pub_date": format_local_iso(F.col("posted")),
        "language": F.when(cyrillic_count * 5 > F.length("text"), "ru").otherwise("en"),
        "description": F.substring("text", 1, MESSAGE_DESCRIPTION_LENGTH),
    }
    return _deduplicate_per_day(messages, columns)


@dataclass(frozen=True)
class NewsFeed:
    """A news feed's payload kind and parser."""

    kind: str
    parse: Callable[[DataFrame], DataFrame]


NEWS_FEEDS = {
    "rss": NewsFeed("rss", rss_articles),
    "cards": NewsFeed("card_list", card_articles),
    "sections": NewsFeed("section_list", section_articles),
    "exchange": NewsFeed("link_list", exchange_articles),
    "legal": NewsFeed("legal_list", legal_acts),
    "channels": NewsFeed("channel", channel_articles),
}


def _deduplicate_per_day(
    df: DataFrame,
    columns: dict[str, Column],
    address: str = "url",
    keep: Callable[[str], Column] = F.desc,
) -> DataFrame:
    """Deduplicate articles per run date, since fetched pages can overlap.

    Keeps the last occurrence by default, or the first with `keep=F.asc`.
    """
    articles = df.withColumns(columns).withColumn("article_id", F.md5(address))
    sort_order = [keep(name) for name in LINEAGE_COLUMNS]
    deduplicated_df = keep_first(articles, ["run_date", "article_id"], sort_order)
    return deduplicated_df.select("run_date", "article_id", *columns, *LINEAGE_COLUMNS)


def _coalesce_with_run_date(*date_cols: Column | str) -> Column:
    return F.coalesce(*date_cols, F.col("run_date").cast("string"))


def _parse_long_date(text: Column) -> Column:
    """Parse a date like 'January 9, 2026' into an ISO timestamp at local midnight."""
    return local_text_to_iso(text, "MMMM d, yyyy")


def _parse_adoption_date(description: Column) -> Column:
    """Parse the first date like 'от 6 апреля 2026' into an ISO timestamp at local midnight.

    An unrecognized month defaults to January.
    """
    pattern = (
        rf"от{WHITESPACE}+(\d\d?){WHITESPACE}+({WORD_CHARACTER}+){WHITESPACE}+(\d{{4}})"
    )
    day, month_name, year = (
        F.regexp_extract(description, pattern, group) for group in (1, 2, 3)
    )
    month = F.greatest(
        F.array_position(F.lit(list(GENITIVE_MONTHS)), month_name), F.lit(1)
    )
    iso_format = f"%s-%02d-%sT00:00:00{LOCAL_OFFSET}"
    return F.when(
        year != "", F.format_string(iso_format, year, month, F.lpad(day, 2, "0"))
    )
