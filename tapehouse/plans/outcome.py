"""The result type returned by jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapehouse.sources.tables import Metrics

log = logging.getLogger("tapehouse")


@dataclass(frozen=True)
class JobResult:
    """A job's metrics, plus its processed rows if they cannot be read from the stored tables."""

    metrics: Metrics
    rows: DataFrame | None = None


def finish_job(
    job_name: str, metrics: Metrics, rows: DataFrame | None = None
) -> JobResult:
    """Log a job's metrics and return them as a `JobResult`."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return JobResult(metrics, rows)
