"""Table definitions and directory layout of a lakehouse under a single root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tapehouse.sources import schemas
from tapehouse.sources.bronze import LandingZone
from tapehouse.sources.files import Location, create_scratch_folder
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.tables import RunDateLog, Metrics, Table, VersionedTable


class Lakehouse:
    """Exposes each table as an attribute: `Lakehouse(spark, root).fact_prices.read()`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.bronze = LandingZone(self.root / "bronze")

        silver = self.root / "silver"
        run_partition_cols = ("run_date",)
        # A backfill can share a run date with a daily load, and neither may overwrite the other.
        load_partition_cols = ("run_date", "is_backfill")
        self.silver_prices = Table(
            silver / "prices", schemas.SILVER_PRICES, load_partition_cols
        )
        self.silver_companies = Table(
            silver / "companies", schemas.SILVER_COMPANIES, run_partition_cols
        )
        self.silver_macro = Table(
            silver / "macro", schemas.SILVER_MACRO, load_partition_cols
        )
        self.silver_news = Table(
            silver / "news", schemas.SILVER_NEWS, run_partition_cols
        )
        self.price_file_records = VersionedTable(
            silver / "price_files", schemas.PRICE_FILE_RECORDS
        )

        gold = self.root / "gold"
        self.dim_date = VersionedTable(gold / "dim_date", schemas.DIM_DATE)
        self.dim_country = VersionedTable(gold / "dim_country", schemas.DIM_COUNTRY)
        self.dim_company = KeyedTable(
            gold / "dim_company", schemas.DIM_COMPANY, key=("ticker", "valid_from")
        )
        self.merged_company_days = RunDateLog(gold / "dim_company" / "merged")
        self.fact_macro = VersionedTable(gold / "fact_macro", schemas.FACT_MACRO)
        self.fact_prices = KeyedTable(
            gold / "fact_prices",
            schemas.FACT_PRICES,
            partition_by=("month_key",),
            cluster_by=("ticker", "date"),
            key=("ticker", "date"),
        )
        self.latest_bars = KeyedTable(
            gold / "latest_bars", schemas.BARS, key=("ticker",)
        )
        article_options = {"key": ("article_id",), "indexed": True}
        self.news_articles = KeyedTable(
            gold / "news_articles",
            schemas.NEWS_ARTICLES,
            partition_by=run_partition_cols,
            cluster_by=("pub_date",),
            **article_options,
        )

        quarantine = self.root / "quarantine"
        self.quarantined_bars = KeyedTable(
            quarantine / "bars", schemas.BARS, key=("ticker", "date")
        )
        self.corrupt_records = VersionedTable(
            quarantine / "price_files", schemas.CORRUPT_RECORDS
        )

        reports = self.root / "reports"
        report_options = {
            "cluster_by": ("ticker", "fiscal_year"),
            "key": ("report_id",),
        }
        extraction_options = report_options | {"key": ("report_id", "extracted_at")}
        self.fin_reports = KeyedTable(
            reports / "catalog", schemas.FIN_REPORTS, **report_options
        )
        self.fin_statements = KeyedTable(
            reports / "statements", schemas.FIN_STATEMENTS, **extraction_options
        )
        self.fin_flows = KeyedTable(
            reports / "flows", schemas.FIN_FLOWS, **extraction_options
        )
        self.report_files = Table(reports / "files", schemas.REPORT_FILES)
        self.model_replies = Table(self.root / "model_replies", schemas.RAW_PAYLOADS)

        map_layers = self.root / "map"
        self.map_assets = VersionedTable(map_layers / "assets", schemas.MAP_ASSETS)
        self.rail_lines = VersionedTable(map_layers / "rail_lines", schemas.RAIL_LINES)
        self.rail_hubs = VersionedTable(map_layers / "rail_hubs", schemas.RAIL_HUBS)

        live = self.root / "live"
        self.latest_quotes = KeyedTable(
            live / "latest_quotes", schemas.LATEST_QUOTES, key=("ticker",)
        )
        self.aircraft_positions = KeyedTable(
            live / "aircraft_positions", schemas.AIRCRAFT_POSITIONS, key=("icao",)
        )
        self.news_by_day = KeyedTable(
            live / "news_by_day",
            schemas.NEWS_BY_DAY,
            partition_by=("month_key",),
            cluster_by=("pub_day",),
            **article_options,
        )
        self.counted_news_lines = KeyedTable(
            live / "counted_news_lines",
            schemas.COUNTED_LINES,
            run_partition_cols,
            key=("run_date", "line_id"),
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in shared scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark).path)

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view named after its attribute."""
        for name, table in vars(self).items():
            if isinstance(table, Table | VersionedTable | KeyedTable):
                table.read().createOrReplaceTempView(name)

    def keyed_tables(self) -> dict[str, KeyedTable]:
        """Return the tables that support row-level updates, by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, KeyedTable)
        }

    def upgrade(self) -> dict[str, Metrics]:
        """Migrate legacy tables to the current layout. This operation is idempotent."""
        tables = self.keyed_tables()
        return {
            name: table.upgrade()
            for name, table in tables.items()
            if table.is_outdated()
        }

    def superseded(self) -> list[str]:
        """Return the paths of all table versions and files that new readers no longer use."""
        tables = (
            t for t in vars(self).values() if isinstance(t, VersionedTable | KeyedTable)
        )
        return [location.path for table in tables for location in table.superseded()]

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return (self.root / "progress" / name).path
