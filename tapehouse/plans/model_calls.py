"""Jobs that send prompts to a language model from the executors and store its replies.

The library does not include a model or HTTP client. The caller passes plain functions that handle
credentials, retries and page limits, and return None to skip an item. Replies use the raw payload
schema, so the extraction and briefing jobs can read them directly. Only items without a stored
reply are sent, so a rerun makes no redundant calls and failed items are retried on the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import to_utc_midnight
from tapehouse.operators.joins import exclude_existing_keys
from tapehouse.operators.prompts import REPORT_PROMPTS, briefing_prompts
from tapehouse.operators.replies import get_usable_replies
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.lakehouse import Lakehouse

# Takes a prompt and an optional PDF attachment and returns the reply.
Model = Callable[[str, bytes | None], str | None]
# Takes a URL and returns the response body.
Download = Callable[[str], bytes | None]

DEFAULT_CONCURRENCY = 8


def generate_briefings(
    lake: Lakehouse,
    contexts: DataFrame,
    model: Model,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> JobResult:
    """Call the model to generate each day's briefing in every language."""
    requests = briefing_prompts(contexts).select(
        F.lit("briefing_reply").alias("kind"),
        F.col("language").alias("subject"),
        F.lit("").alias("url"),
        to_utc_midnight("briefing_date").alias("fetched_at"),
        "prompt",
        F.lit(None).cast("binary").alias("pdf"),
    )
    existing_replies = get_usable_replies(lake.model_replies.read(), "briefing_reply")
    pending = exclude_existing_keys(
        requests, existing_replies, ["subject", "fetched_at"]
    )
    return _call_model(lake, pending, model, concurrency)


def download_reports(
    lake: Lakehouse,
    reports: DataFrame,
    download: Download,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> JobResult:
    """Download and store the missing files of the given reports, discarding non-PDF responses."""
    download_udf = F.udf(download, "binary").asNondeterministic()
    downloaded = (
        exclude_existing_keys(reports, lake.report_files.read(), ["report_id"])
        .repartition(concurrency, "report_id")
        .withColumn("pdf", download_udf("source_url"))
        .filter(F.startswith("pdf", F.lit(b"%PDF")))
    )
    return finish_job("report files", lake.report_files.append(downloaded))


def extract_reports(
    lake: Lakehouse,
    reports: DataFrame,
    model: Model,
    kinds: Sequence[str] = ("statement_reply", "flows_reply"),
    concurrency: int = DEFAULT_CONCURRENCY,
) -> JobResult:
    """Send the stored PDFs of the given reports to the model, once per reply kind."""
    subjects = reports.select(F.col("report_id").alias("subject"))
    counts = {}
    for kind in kinds:
        existing_replies = get_usable_replies(lake.model_replies.read(), kind)
        pending = exclude_existing_keys(subjects, existing_replies, ["subject"])
        requests = lake.report_files.read().select(
            F.lit(kind).alias("kind"),
            F.col("report_id").alias("subject"),
            F.col("source_url").alias("url"),
            F.lit(datetime.now(UTC)).alias("fetched_at"),
            F.lit(REPORT_PROMPTS[kind]).alias("prompt"),
            "pdf",
        )
        result = _call_model(
            lake, requests.join(pending, "subject", "left_semi"), model, concurrency
        )
        counts[kind] = result.metrics["rows"]
    return JobResult(counts)


def _call_model(
    lake: Lakehouse, requests: DataFrame, model: Model, concurrency: int
) -> JobResult:
    """Call the model once per row and store the replies. The partition count limits concurrency.

    Model latency dominates the runtime, so batching rows through Arrow would not help.
    """
    model_udf = F.udf(model, "string").asNondeterministic()
    payload_id = F.xxhash64("kind", "subject", "fetched_at", "body")
    replies = (
        requests.repartition(concurrency, "subject", "fetched_at")
        .withColumn("body", model_udf("prompt", "pdf"))
        .filter(F.isnotnull("body"))
        .withColumn("payload_id", payload_id)
    )
    return finish_job("model replies", lake.model_replies.append(replies))
