"""Input tables, each stored as a Parquet file or directory named <table>.parquet under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources import schemas

INPUT_SCHEMAS = {
    "api_requests": schemas.API_REQUESTS,
    "bronze_companies": schemas.BRONZE_COMPANIES,
    "bronze_macro": schemas.BRONZE_MACRO,
    "bronze_news": schemas.BRONZE_NEWS,
    "bronze_prices": schemas.BRONZE_PRICES,
    "entities": schemas.ENTITIES,
    "fin_flows": schemas.FIN_FLOWS,
    "fin_reports": schemas.FIN_REPORTS,
    "fin_statements": schemas.FIN_STATEMENTS,
    "lookups": schemas.LOOKUPS,
    "raw_payloads": schemas.RAW_PAYLOADS,
    "ticker_book": schemas.TICKER_BOOK,
}


@dataclass(frozen=True)
class Inputs:
    """Reads input tables by name, with their declared schemas: `inputs["ticker_book"]`."""

    spark: SparkSession
    root: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )
