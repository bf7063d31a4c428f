"""Build the LLM prompt context for the daily market briefing and parse the model's reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.dates import to_utc_date
from tapehouse.functions.text import empty_if_null
from tapehouse.operators.joins import spread_join
from tapehouse.operators.news import importance_sort_key
from tapehouse.operators.payloads import each
from tapehouse.operators.ranking import collect_in_order, top_n_per_key
from tapehouse.operators.replies import get_usable_replies

MAX_CANDIDATES = 35
# An article remains eligible for this many days after its publication date.
MAX_ARTICLE_AGE_DAYS = 2
# Maps each briefing section to the reply field that holds its bullets.
SECTIONS = {"kz": "kz_bullets", "world": "world_bullets"}


def select_candidate_articles(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """For each `run_date` in `runs`, select the most important recent articles ingested by that date.

    `ref` is the zero-based index that the model uses to cite an article.
    """
    output_columns = [
        "article_id",
        "title",
        "source",
        "impact",
        "weight",
        "pub_date",
        "url",
    ]
    order_by = [importance_sort_key()]
    eligible_articles = articles.select(
        *output_columns,
        "run_date",
        F.date_add(to_utc_date("pub_date"), MAX_ARTICLE_AGE_DAYS).alias("fresh_until"),
    ).filter(F.col("run_date") <= F.col("fresh_until"))
    # Articles with the same eligibility window are ranked on the same days, so only its top N can qualify.
    top_per_window = top_n_per_key(
        eligible_articles, ["run_date", "fresh_until"], order_by, MAX_CANDIDATES, "rank"
    )
    eligible_days = F.filter(
        "days", lambda day: day.between(F.col("run_date"), F.col("fresh_until"))
    )
    daily_articles = top_per_window.withColumn(
        "days", runs.agg(F.collect_set("run_date")).scalar()
    ).select(F.explode(eligible_days).alias("briefing_date"), *output_columns)
    return top_n_per_key(
        daily_articles, ["briefing_date"], order_by, MAX_CANDIDATES, "rank"
    ).select("briefing_date", (F.col("rank") - 1).alias("ref"), *output_columns)


def build_prompt_contexts(candidates: DataFrame) -> DataFrame:
    """Format each day's candidate articles as numbered lines for the prompt."""
    line = F.format_string(
        "[%d] [%s] %s (impact: %s)", "ref", "source", "title", "impact"
    )
    return candidates.groupBy("briefing_date").agg(
        F.count("*").cast("int").alias("article_count"),
        F.array_join(collect_in_order(line, "ref"), "\n").alias("context"),
    )


def parse_bullets_with_citations(
    payloads: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Parse each briefing bullet and add the URL and source of the article it cites.

    Both are '' if the bullet's `ref` does not match one of that day's candidates.
    """
    sections = [
        F.struct(
            F.lit(name).alias("section"),
            variants.items("doc", f"$.{field}").alias("bullets"),
        )
        for name, field in SECTIONS.items()
    ]
    replies = get_usable_replies(payloads, "briefing_reply").select(
        "payload_id",
        F.col("run_date").alias("briefing_date"),
        F.col("subject").alias("language"),
        empty_if_null(variants.text("doc", "$.headline")).alias("headline"),
        F.inline(F.array(*sections)),
    )
    bullets = each(replies, F.col("bullets"), "bullet").withColumns(
        {
            "text": empty_if_null(variants.text("bullet", "$.text")),
            "ref": variants.get_integer("bullet", "$.ref"),
        }
    )
    citation_lookup = candidates.select("briefing_date", "ref", "url", "source")
    return spread_join(
        bullets, citation_lookup, ["briefing_date", "ref"], "left"
    ).select(
        "payload_id",
        "section",
        "position",
        "briefing_date",
        "language",
        "headline",
        "text",
        F.when(F.isnull("source"), "").otherwise(F.col("url")).alias("url"),
        empty_if_null("source").alias("source"),
    )
