"""A JSON Lines streaming source, and helpers to replay a stored table through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapehouse.sources.files import (
    JSON_READ_OPTIONS,
    JSON_TIMESTAMP_FORMAT,
    Location,
    create_scratch_folder,
)

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A landing folder for JSON Lines files with an explicit schema."""

    folder: Location
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        df.write.json(
            self.folder.path, mode="append", timestampFormat=JSON_TIMESTAMP_FORMAT
        )

    def stream(self, state_partitions: int | None = None) -> DataFrame:
        """Read the landing folder as a streaming DataFrame.

        A stateful query has one state store per shuffle partition. Their number is fixed on its
        first run, and each adds overhead to every micro-batch. `state_partitions` sets that
        number without modifying the caller's session.
        """
        self.folder.make()
        session = self.folder.spark
        if state_partitions:
            session = session.newSession()
            session.conf.set("spark.sql.shuffle.partitions", state_partitions)
        return session.readStream.options(**JSON_READ_OPTIONS).json(
            self.folder.path, self.schema
        )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    date_col: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> None:
    """Replay `df` through a streaming job in `date_col` order, in batches of whole days.

    The query stops after each batch and resumes from its checkpoint for the next one.
    """
    inbox = Inbox(create_scratch_folder(df.sparkSession), df.schema)
    dates = sorted(row[0] for row in df.select(date_col).distinct().collect())
    dates_per_batch = max(1, math.ceil(len(dates) / num_batches))
    writer = job(inbox.stream(state_partitions))
    for start in range(0, len(dates), dates_per_batch):
        batch_dates = dates[start : start + dates_per_batch]
        inbox.deliver(df.filter(date_col.between(batch_dates[0], batch_dates[-1])))
        run_until_caught_up(writer)
