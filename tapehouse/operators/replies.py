"""Parse LLM replies, which may be bare JSON objects, code-fenced JSON or unusable free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.evaluation import let
from tapehouse.functions.text import strip
from tapehouse.operators.payloads import documents
from tapehouse.operators.ranking import keep_first

_CODE_FENCE = "```"


def parse_replies(payloads: DataFrame, kind: str) -> DataFrame:
    """Parse the replies of one kind into `doc`; `is_usable` flags non-empty JSON objects."""
    parsed = documents(payloads, kind, let(_strip_code_fence("body"), variants.record))
    is_usable = F.coalesce(F.size(variants.fields("doc")) > 0, F.lit(False))
    return parsed.withColumn("is_usable", is_usable)


def get_usable_replies(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the replies of one kind that parse to a non-empty JSON object."""
    return parse_replies(payloads, kind).filter("is_usable")


def get_latest_reply_per_report(payloads: DataFrame, kind: str) -> DataFrame:
    """Return each report's latest usable reply of one kind as `report_id`, `fetched_at` and `doc`."""
    replies = get_usable_replies(payloads, kind).withColumnRenamed(
        "subject", "report_id"
    )
    latest_replies = keep_first(
        replies, ["report_id"], [F.desc("fetched_at"), F.desc("payload_id")]
    )
    return latest_replies.select("report_id", "fetched_at", "doc")


def _strip_code_fence(body_col: str) -> Column:
    fence_pattern = rf"(?s)\A{_CODE_FENCE}(?:json)?(.*?)(?:{_CODE_FENCE}.*)?\z"
    return strip(F.regexp_replace(strip(body_col), fence_pattern, "$1"))
