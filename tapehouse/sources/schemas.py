"""Explicit schemas for all tables. Inference is avoided: one small file could change a type."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def optional(data_type: DataType, *names: str) -> list[StructField]:
    """Return nullable fields of the given type."""
    return [StructField(name, data_type) for name in names]


def required(data_type: DataType, *names: str) -> list[StructField]:
    """Return non-nullable fields of the given type. Tables reject nulls in them on write."""
    return [StructField(name, data_type, nullable=False) for name in names]


def struct(*field_groups: list[StructField]) -> StructType:
    """Build a schema by concatenating groups of fields in order."""
    return StructType([field for group in field_groups for field in group])


PRICE_FIELDS = ("open", "high", "low", "close")

STATEMENT_METRICS = (
    "revenue",
    "gross_profit",
    "operating_profit",
    "ebitda",
    "net_income",
    "eps",
    "total_assets",
    "total_liabilities",
    "total_equity",
    "total_debt",
    "cash_and_equivalents",
    "current_assets",
    "current_liabilities",
    "operating_cash_flow",
    "investing_cash_flow",
    "financing_cash_flow",
    "capex",
    "free_cash_flow",
    "net_interest_income",
    "loan_portfolio",
    "deposits",
    "npl_ratio",
    "capital_adequacy_ratio",
)

_BAR_FIELDS = (
    optional(DOUBLE, *PRICE_FIELDS)
    + optional(LONG, "volume")
    + optional(STRING, "currency")
)
_PROFILE_FIELDS = (
    optional(STRING, "short_name", "sector", "industry", "country")
    + optional(LONG, "market_cap")
    + optional(STRING, "currency")
)
TAGS = struct(
    optional(STRING, "companies", "sectors", "countries", "topics", "impact"),
    optional(INT, "weight"),
    optional(BOOLEAN, "is_legal"),
    optional(STRING, "category"),
)
_ARTICLE_FIELDS = (
    required(STRING, "article_id")
    + optional(STRING, "source", "source_type", "title", "url")
    + optional(TIMESTAMP, "pub_date")
    + optional(BOOLEAN, "pub_date_imputed")
    + optional(STRING, "language", "description")
    + TAGS.fields
)

# Inputs

BRONZE_PRICES = struct(
    required(LONG, "line_id"),
    required(STRING, "feed"),
    required(BOOLEAN, "is_backfill"),
    required(DATE, "run_date"),
    optional(STRING, "date", "ticker"),
    optional(DOUBLE, *PRICE_FIELDS, "adj_close", "volume"),
    optional(STRING, "currency", "exchange"),
)
BRONZE_COMPANIES = struct(
    required(LONG, "line_id"),
    required(DATE, "run_date"),
    optional(STRING, "symbol"),
    _PROFILE_FIELDS,
)
BRONZE_MACRO = struct(
    required(LONG, "line_id"),
    required(BOOLEAN, "is_backfill"),
    required(DATE, "run_date"),
    optional(STRING, "country"),
    required(STRING, "indicator_code", "indicator_name"),
    optional(STRING, "date"),
    optional(DOUBLE, "value"),
)
BRONZE_NEWS = struct(
    required(LONG, "line_id"),
    required(STRING, "feed"),
    required(DATE, "run_date"),
    optional(
        STRING,
        "article_id",
        "source",
        "source_type",
        "title",
        "url",
        "link",
        "pub_date",
    ),
    optional(STRING, "language", "description", "ticker", "doc_type"),
    optional(BOOLEAN, "is_new"),
    optional(STRING, "reviewed_impact"),
)
RAW_PAYLOADS = struct(
    required(LONG, "payload_id"),
    required(STRING, "kind"),
    optional(STRING, "subject"),
    required(STRING, "url"),
    required(TIMESTAMP, "fetched_at"),
    optional(STRING, "body"),
)
FIN_REPORTS = struct(
    required(STRING, "report_id", "ticker"),
    required(INT, "fiscal_year"),
    required(STRING, "doc_type"),
    optional(INT, "quarter"),
    required(STRING, "source_url"),
    optional(STRING, "stored_path"),
    optional(DATE, "filing_date"),
    optional(STRING, "language"),
    required(BOOLEAN, "extracted"),
    required(TIMESTAMP, "indexed_at"),
)
FIN_STATEMENTS = struct(
    required(STRING, "report_id", "ticker"),
    required(INT, "fiscal_year"),
    optional(INT, "quarter"),
    optional(STRING, "currency", "units"),
    optional(DOUBLE, *STATEMENT_METRICS),
    required(TIMESTAMP, "extracted_at"),
    optional(STRING, "model"),
)
FIN_FLOWS = struct(
    required(STRING, "report_id", "ticker"),
    required(INT, "fiscal_year"),
    required(STRING, "source_label", "target_label"),
    required(DOUBLE, "value"),
    optional(STRING, "currency", "units"),
    required(TIMESTAMP, "extracted_at"),
)
_KPI = struct(optional(STRING, "kpi"), optional(DOUBLE, "value"))
_BOOK_YEAR = struct(
    optional(INT, "year"),
    optional(DOUBLE, "revenue_bn", "ebitda_bn", "net_income_bn", "total_assets_bn"),
    optional(DOUBLE, "total_equity_bn", "total_debt_bn", "cash_bn", "capex_bn"),
    optional(DOUBLE, "eps", "book_value_ps", "dps"),
)
TICKER_BOOK = struct(
    required(STRING, "ticker", "name", "market", "sector"),
    required(BOOLEAN, "is_bank"),
    optional(ArrayType(STRING), "keywords"),
    optional(LONG, "shares_outstanding"),
    optional(ArrayType(_KPI), "sector_kpis"),
    optional(ArrayType(_BOOK_YEAR), "annual"),
)
_STAKE = struct(
    optional(STRING, "owner_id"),
    optional(DOUBLE, "stake"),
    optional(INT, "since"),
    optional(STRING, "note"),
)
ENTITIES = struct(
    required(STRING, "entity_id", "name", "entity_type"),
    optional(STRING, "ticker", "sector"),
    required(STRING, "country"),
    optional(INT, "founded"),
    optional(ArrayType(_STAKE), "owners"),
)
API_REQUESTS = struct(
    required(LONG, "request_id"),
    required(TIMESTAMP, "requested_at"),
    required(STRING, "endpoint"),
    optional(STRING, "ticker"),
    optional(DATE, "on_date", "from_date", "to_date"),
    optional(STRING, "topic", "source"),
    optional(INT, "row_limit"),
    optional(STRING, "indicator", "country"),
    optional(INT, "from_year", "to_year"),
    optional(ArrayType(STRING), "watchlist"),
)
LOOKUPS = struct(
    required(STRING, "kind", "term"),
    optional(STRING, "label"),
    optional(ArrayType(STRING), "codes"),
    optional(INT, "weight"),
)

# Silver

# Ingestion order of the records within a run. An imported record has only its `number`; a record
# parsed from a payload is ordered by its feed, its payload and its position in that payload.
LINE_ID = struct(
    optional(INT, "feed"),
    optional(TIMESTAMP, "fetched_at"),
    optional(LONG, "payload_id", "number"),
)
# Ingestion metadata columns of a silver row, as opposed to its business data.
LANDING_COLUMNS = ("is_backfill", "line_id")
_RUN_FIELDS = (
    required(DATE, "run_date")
    + required(BOOLEAN, "is_backfill")
    + optional(LINE_ID, "line_id")
)
SILVER_PRICES = struct(
    _RUN_FIELDS, required(STRING, "ticker"), required(DATE, "date"), _BAR_FIELDS
)
SILVER_COMPANIES = struct(
    required(DATE, "run_date"),
    required(STRING, "ticker"),
    _PROFILE_FIELDS,
    required(BOOLEAN, "is_stub"),
)
SILVER_MACRO = struct(
    _RUN_FIELDS,
    required(STRING, "country", "indicator_name"),
    required(INT, "year"),
    optional(STRING, "indicator_code"),
    required(DOUBLE, "value"),
)
SILVER_NEWS = struct(required(DATE, "run_date"), _ARTICLE_FIELDS)

# Gold

DIM_DATE = struct(
    required(INT, "date_key"),
    required(DATE, "date"),
    required(INT, "year", "quarter", "month", "week", "day_of_week"),
    required(BOOLEAN, "is_weekend"),
)
DIM_COUNTRY = struct(required(STRING, "country"), optional(STRING, "country_name"))
DIM_COMPANY = struct(
    required(LONG, "company_key"),
    required(STRING, "ticker"),
    _PROFILE_FIELDS,
    required(DATE, "valid_from", "valid_to"),
    required(BOOLEAN, "is_current"),
)
BARS = struct(
    required(STRING, "ticker"),
    required(DATE, "date"),
    _BAR_FIELDS,
    required(DATE, "run_date"),
)
FACT_PRICES = struct(
    required(INT, "date_key"),
    required(DATE, "date"),
    required(STRING, "ticker"),
    _BAR_FIELDS,
    required(DATE, "run_date"),
    required(INT, "month_key"),
)
FACT_MACRO = struct(
    required(STRING, "country_code", "indicator_name"),
    required(INT, "year"),
    required(DOUBLE, "value"),
    required(DATE, "run_date"),
)
# `is_repeat` flags the duplicates of an article that later daily appends store.
NEWS_ARTICLES = struct(
    _ARTICLE_FIELDS, required(DATE, "run_date"), required(BOOLEAN, "is_repeat")
)

# Tables maintained by streaming jobs

LATEST_QUOTES = struct(BARS.fields, optional(DOUBLE, "change_pct"))
AIRCRAFT_POSITIONS = struct(
    required(STRING, "icao"),
    required(TIMESTAMP, "last_seen"),
    optional(STRING, "callsign"),
    optional(DOUBLE, "lat", "lon"),
    optional(INT, "alt"),
    optional(DOUBLE, "seen_pos"),
    required(LONG, "sightings"),
)
NEWS_BY_DAY = struct(
    required(STRING, "article_id"),
    required(DATE, "pub_day"),
    optional(STRING, "source", "title", "url"),
    required(TIMESTAMP, "pub_date"),
    required(DATE, "first_run_date", "last_run_date"),
    required(LONG, "copies", "batch_id"),
    optional(LINE_ID, "line_id"),
    required(INT, "month_key"),
)
COUNTED_LINES = struct(
    required(DATE, "run_date"), optional(LINE_ID, "line_id"), required(LONG, "batch_id")
)

# Downloaded reports

REPORT_FILES = struct(
    required(STRING, "report_id", "source_url"), required(BinaryType(), "pdf")
)

# External price files

PRICE_FILE_RECORDS = struct(
    required(LONG, "payload_id"),
    required(STRING, "path"),
    optional(STRING, "date", "ticker", "run_date"),
    optional(DOUBLE, *PRICE_FIELDS, "volume"),
)
CORRUPT_RECORDS = struct(required(LONG, "payload_id"), required(STRING, "path", "raw"))

# Map layers

_FEATURE_FIELDS = (
    required(LONG, "payload_id")
    + required(INT, "position")
    + optional(STRING, "asset_id", "name")
)
RAIL_LINES = struct(
    _FEATURE_FIELDS, optional(ArrayType(ArrayType(DOUBLE)), "coordinates")
)
RAIL_HUBS = struct(
    _FEATURE_FIELDS,
    optional(STRING, "ticker", "hub_type", "status"),
    optional(DOUBLE, "lon", "lat", "annual_tonnage_mt"),
    optional(INT, "size_class"),
)
MAP_ASSETS = struct(
    required(LONG, "payload_id"),
    required(INT, "position"),
    optional(STRING, "layer", "asset_id", "name", "ticker", "geometry_type"),
    optional(INT, "vertices"),
    optional(DOUBLE, "lon", "lat"),
    optional(INT, "size_class"),
    optional(STRING, "category"),
)
