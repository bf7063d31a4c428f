"""The bronze layer: raw feed records stored in JSON Lines files or input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.functions.text import empty_if_null
from tapehouse.sources import schemas
from tapehouse.sources.files import JSON_READ_OPTIONS, JSON_TIMESTAMP_FORMAT, Location
from tapehouse.sources.inputs import INPUT_SCHEMAS, Inputs
from tapehouse.sources.tables import Metrics, create_empty_df, observe_metrics


class LoadType(StrEnum):
    """How records were ingested: by a daily run or from a backfill file."""

    DAILY = "daily"
    BACKFILL = "backfill"


@dataclass(frozen=True)
class Dataset:
    """A bronze dataset and the fields provided by each of its feeds."""

    name: str
    feeds: Mapping[str, tuple[str, ...]]

    @property
    def table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def schema(self) -> StructType:
        return INPUT_SCHEMAS[self.table]

    def file_schema(self, feed: str | None = None) -> StructType:
        """Return the declared schema of a feed's files. An unknown feed may provide any field."""
        default_fields = [
            name for name in self.schema.names if name not in ("feed", "is_backfill")
        ]
        field_names = {"line_id", "run_date", *self.feeds.get(feed, default_fields)}
        return schemas.struct(
            [column for column in self.schema if column.name in field_names],
            schemas.optional(schemas.TIMESTAMP, "fetched_at"),
            schemas.optional(schemas.LONG, "payload_id"),
            schemas.optional(schemas.INT, "position"),
        )


_BAR_FIELDS = ("date", "ticker", *schemas.PRICE_FIELDS, "volume")
_PROFILE_FIELDS = (
    "symbol",
    "short_name",
    "sector",
    "industry",
    "country",
    "market_cap",
    "currency",
)
_MACRO_FIELDS = ("country", "indicator_code", "indicator_name", "date", "value")
_ARTICLE_FIELDS = (
    "article_id",
    "source",
    "source_type",
    "title",
    "url",
    "pub_date",
    "language",
    "description",
    "reviewed_impact",
)

PRICES = Dataset(
    "prices",
    {
        "global": (*_BAR_FIELDS, "adj_close"),
        "local": (*_BAR_FIELDS, "currency", "exchange"),
    },
)
COMPANIES = Dataset("companies", {"profiles": _PROFILE_FIELDS})
MACRO = Dataset("macro", {"indicators": _MACRO_FIELDS, "policy_rates": _MACRO_FIELDS})
NEWS = Dataset(
    "news",
    {
        "rss": (*_ARTICLE_FIELDS, "link", "ticker"),
        "cards": _ARTICLE_FIELDS,
        "sections": _ARTICLE_FIELDS,
        "exchange": _ARTICLE_FIELDS,
        "legal": (*_ARTICLE_FIELDS, "doc_type", "is_new"),
        "channels": _ARTICLE_FIELDS,
    },
)
DATASETS = (PRICES, COMPANIES, MACRO, NEWS)


class BronzeSource(Protocol):
    """The interface through which the silver jobs read bronze data."""

    def lines(
        self,
        dataset: Dataset,
        run_date: date | None = None,
        load: LoadType | None = None,
    ) -> DataFrame:
        """Return the records from all feeds, optionally filtered by run date and load type."""

    def run_dates(self, *datasets: Dataset) -> list[date]:
        """Return the run dates with data from any feed of the datasets, in ascending order."""


@dataclass(frozen=True)
class BronzeTables:
    """A bronze source backed by the input tables, optionally limited to runs `before` a date."""

    inputs: Inputs
    before: date | None = None

    def lines(
        self,
        dataset: Dataset,
        run_date: date | None = None,
        load: LoadType | None = None,
    ) -> DataFrame:
        df = self.inputs[dataset.table]
        if self.before:
            df = df.filter(F.col("run_date") < self.before)
        if run_date:
            df = df.filter(F.col("run_date") == run_date)
        if load:
            df = df.filter(_is_backfill(df) == (load is LoadType.BACKFILL))
        return df

    def run_dates(self, *datasets: Dataset) -> list[date]:
        dates_df = reduce(
            DataFrame.union,
            (self.lines(dataset).select("run_date") for dataset in datasets),
        )
        return sorted(row.run_date for row in dates_df.distinct().collect())


_PARTITION_COLUMNS = ("feed", "load", "period")
# JSON repeats field names in every record, so even the fastest gzip level compresses it well.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Gzip files are not splittable, so a large run needs multiple files to be read in parallel.
MAX_FILE_LINES = 250_000


@dataclass(frozen=True)
class LandingZone:
    """Bronze records as JSON files in <dataset>/feed=<feed>/load=<daily|backfill>/period=<period>/.

    The period is the run date, except for backfill files, which may cover a year or all history.
    Feeds without files are skipped. A corrupt file fails the read so it is not mistaken for a holiday.
    Files are written with gzip; uncompressed files can also be read.
    """

    root: Location

    def write(
        self,
        dataset: Dataset,
        df: DataFrame,
        period: Column | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Write the records, overwriting only the affected partitions.

        Without a `feed` column, records default to the dataset's first feed. Without
        `is_backfill`, they are treated as a daily load.
        """
        feed = (
            F.col("feed") if "feed" in df.columns else F.lit(next(iter(dataset.feeds)))
        )
        partition_exprs = {
            "feed": feed,
            "load": F.when(_is_backfill(df), LoadType.BACKFILL.value).otherwise(
                LoadType.DAILY.value
            ),
            "period": (F.col("run_date") if period is None else period).cast("string"),
        }
        output_df = (
            df.withColumns(partition_exprs)
            .drop("is_backfill")
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        output_df, observation = observe_metrics(output_df, **metrics)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.options(
            timestampFormat=JSON_TIMESTAMP_FORMAT,
            maxRecordsPerFile=MAX_FILE_LINES,
            **_COMPRESSION_OPTIONS,
        )
        writer.partitionBy(*_PARTITION_COLUMNS).json((self.root / dataset.name).path)
        return observation.get

    def lines(
        self,
        dataset: Dataset,
        run_date: date | None = None,
        load: LoadType | None = None,
    ) -> DataFrame:
        combined_df = self._read(dataset, [], dataset.file_schema())
        for feed_folder in (self.root / dataset.name).children("feed="):
            folders = [
                feed_folder / f"load={load_type}"
                for load_type in ([load] if load else LoadType)
            ]
            if run_date:
                folders = [folder / f"period={run_date}" for folder in folders]
            schema = dataset.file_schema(feed_folder.name.removeprefix("feed="))
            feed_df = self._read(dataset, folders, schema)
            combined_df = combined_df.unionByName(feed_df, allowMissingColumns=True)
        return _conform_to_bronze_schema(dataset, combined_df)

    def run_dates(self, *datasets: Dataset) -> list[date]:
        periods = {
            period_folder.name.removeprefix("period=")
            for dataset in datasets
            for feed_folder in (self.root / dataset.name).children("feed=")
            for load_folder in feed_folder.children("load=")
            for period_folder in load_folder.children("period=")
        }
        iso_dates = [
            period for period in periods if re.fullmatch(r"\d{4}-\d\d-\d\d", period)
        ]
        return sorted(map(date.fromisoformat, iso_dates))

    def records(
        self,
        dataset: Dataset,
        schema: StructType,
        load: LoadType = LoadType.DAILY,
        feed: str | None = None,
    ) -> DataFrame:
        """Read the raw records with the given schema, plus the `feed` and `period` partition columns."""
        root = self.root / dataset.name
        feed_folders = [root / f"feed={feed}"] if feed else root.children("feed=")
        return self._read(
            dataset, [folder / f"load={load}" for folder in feed_folders], schema
        ).drop("load")

    def stream(self, dataset: Dataset) -> DataFrame:
        """Stream the records from all feeds as files arrive. Can start before any files exist."""
        folder = self.root / dataset.name
        folder.make()
        reader = self.root.spark.readStream.schema(
            _with_partition_columns(dataset.file_schema())
        )
        return _conform_to_bronze_schema(
            dataset, reader.options(**JSON_READ_OPTIONS).json(folder.path)
        )

    def _read(
        self, dataset: Dataset, folders: list[Location], schema: StructType
    ) -> DataFrame:
        schema = _with_partition_columns(schema)
        existing_paths = [folder.path for folder in folders if folder.exists()]
        if not existing_paths:
            return create_empty_df(self.root.spark, schema)
        reader = self.root.spark.read.option(
            "basePath", (self.root / dataset.name).path
        )
        return reader.options(**JSON_READ_OPTIONS).json(existing_paths, schema=schema)


def with_stored_line_id(df: DataFrame) -> DataFrame:
    """Convert an input table's numeric `line_id` to the stored `schemas.LINE_ID` struct."""
    if isinstance(df.schema["line_id"].dataType, StructType):
        return df
    return df.withColumn("line_id", _imported_line_id())


def _imported_line_id() -> Column:
    return F.struct(F.lit(None), F.lit(None), F.lit(None), "line_id").cast(
        schemas.LINE_ID
    )


def _is_backfill(df: DataFrame) -> Column:
    return F.col("is_backfill") if "is_backfill" in df.columns else F.lit(False)


def _with_partition_columns(schema: StructType) -> StructType:
    return schemas.struct(
        schema.fields, schemas.optional(schemas.STRING, *_PARTITION_COLUMNS)
    )


def _conform_to_bronze_schema(dataset: Dataset, records: DataFrame) -> DataFrame:
    """Conform landing zone records to the columns of the dataset's bronze table.

    Records parsed from payloads have no line number. Their ingestion order is defined by the
    dataset's feed order, then by payload fetch order, then by position within the payload.
    """
    feed_index = F.array_position(F.lit(list(dataset.feeds)), F.col("feed"))
    payload_line_id = F.struct(feed_index, "fetched_at", "payload_id", "position").cast(
        schemas.LINE_ID
    )
    derived_columns = {
        "line_id": F.when(F.isnull("line_id"), payload_line_id).otherwise(
            _imported_line_id()
        ),
        "feed": empty_if_null("feed"),
        "is_backfill": F.col("load") == LoadType.BACKFILL.value,
    }
    return records.withColumns(derived_columns).select(dataset.schema.names)
