"""Command-line interface with one subcommand per job. Each prints its metrics as a JSON line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import catalog
from tapehouse.operators.impact import ImpactModel
from tapehouse.operators.landing.articles import NEWS_FEEDS, NewsFeed, channel_articles
from tapehouse.operators.news import BACKFILL_MONTHS
from tapehouse.operators.payloads import filter_by_fetch_date
from tapehouse.operators.tagging import KeywordTagger, Tagger
from tapehouse.plans import (
    bootstrap,
    gold,
    landing,
    maps,
    reports,
    runs,
    silver,
    training,
)
from tapehouse.plans.outcome import JobResult, log
from tapehouse.queries.listing import QUERIES
from tapehouse.session import build_session
from tapehouse.sources import documents, schemas
from tapehouse.sources.bronze import COMPANIES, NEWS, PRICES, BronzeTables, LoadType
from tapehouse.sources.earlier_layout import LegacyLayoutError
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.streaming import jobs
from tapehouse.streaming.replay import Inbox, run_until_caught_up

Argument = tuple[str, dict[str, Any]]

RUN_DATE = (
    "--run-date",
    {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"},
)
RUN_DATE_FILTER = (
    "--run-date",
    {"type": date.fromisoformat, "help": "only this day (default: all)"},
)
STAGE = (
    "--stage",
    {"type": runs.Stage, "choices": list(runs.Stage), "help": "only this stage"},
)
TICKER = ("--ticker", {"help": "only this ticker"})
YEAR = ("--year", {"type": int, "help": "only this fiscal year"})
LIMIT = ("--limit", {"type": int, "help": "only the first so many"})
DRY_RUN = (
    "--dry-run",
    {"action": "store_true", "help": "show the rows and write nothing"},
)
FILES = (
    "--files",
    {"help": "read the files below this folder, not the fetched payloads"},
)
IMPACT_MODEL = (
    "--impact-model",
    {"help": "judge impact with this saved model, not by keywords"},
)


class CommandContext:
    """Parsed options, input tables and lakehouse for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.inputs = Inputs(spark, options.data)
        self.lake = Lakehouse(spark, options.lake or options.data)

    def payloads(self, run_date: date | None = None) -> DataFrame:
        payloads_df = self.inputs["raw_payloads"].unionByName(
            self.lake.model_replies.read()
        )
        return filter_by_fetch_date(payloads_df, run_date) if run_date else payloads_df

    def files_or_payloads(
        self, reader: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        return (
            reader(self.spark, self.options.files)
            if self.options.files
            else self.payloads()
        )

    def tagger(self) -> Tagger:
        keyword_tagger = KeywordTagger(
            self.inputs["ticker_book"], self.inputs["lookups"]
        )
        path = self.options.impact_model
        return (
            ImpactModel.load(path).in_place_of_rule(keyword_tagger)
            if path
            else keyword_tagger
        )

    def stages(self) -> list[runs.Stage]:
        return [self.options.stage] if self.options.stage else list(runs.Stage)


Handler = Callable[[CommandContext], JobResult]
_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand. Its docstring is the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def choice_argument(name: str, *choices: str) -> Argument:
    return name, {"choices": choices}


@command("import-lines", RUN_DATE_FILTER)
def import_lines(call: CommandContext) -> JobResult:
    """Copy the bronze input tables into the landing zone."""
    return runs.land_bronze_lines(
        BronzeTables(call.inputs), call.lake, call.options.run_date
    )


@command("land-market-data", RUN_DATE_FILTER)
def land_market_data(call: CommandContext) -> JobResult:
    """Parse fetched prices and macro data into the landing zone."""
    payloads_df = call.payloads(call.options.run_date)
    return landing.land_market_data(call.lake, payloads_df, call.inputs["lookups"])


@command(
    "land-news",
    RUN_DATE_FILTER,
    (
        "--history",
        {"action": "store_true", "help": "keep channel messages of earlier days too"},
    ),
)
def land_news(call: CommandContext) -> JobResult:
    """Parse the fetched pages of all news feeds into the landing zone."""
    channel_feed = NewsFeed(
        "channel", partial(channel_articles, history=call.options.history)
    )
    feeds = {**NEWS_FEEDS, "channels": channel_feed}
    return landing.land_news(call.lake, call.payloads(call.options.run_date), feeds)


@command("refile-news", ("--months", {"type": int, "default": BACKFILL_MONTHS}))
def refile_news(call: CommandContext) -> JobResult:
    """Backfill the news history from archived articles, partitioned by publication date."""
    return landing.backfill_news_archive(
        call.lake, call.payloads(), call.options.months
    )


@command("refile-prices")
def refile_prices(call: CommandContext) -> JobResult:
    """Backfill the price history from all fetched bars."""
    return landing.backfill_price_archive(call.lake, call.payloads())


@command("check-price-files", FILES)
def check_price_files(call: CommandContext) -> JobResult:
    """Parse delivered price files into typed records and quarantine corrupt records."""
    return landing.validate_price_files(
        call.lake, call.files_or_payloads(documents.price_files)
    )


SILVER_TABLE = choice_argument("table", "prices", "companies", "macro", "news")


@command("silver", SILVER_TABLE, RUN_DATE, IMPACT_MODEL)
def load_silver(call: CommandContext) -> JobResult:
    """Load one run date into one silver table."""
    bronze = call.lake.bronze
    lake = call.lake
    run_date = call.options.run_date
    return {
        "prices": lambda: silver.load_prices(bronze, lake, run_date),
        "companies": lambda: silver.load_companies(bronze, lake, run_date),
        "macro": lambda: silver.load_macro(bronze, lake, run_date),
        "news": lambda: silver.load_news(bronze, lake, call.tagger(), run_date),
    }[call.options.table]()


@command("preview-news", RUN_DATE, IMPACT_MODEL)
def preview_news(call: CommandContext) -> JobResult:
    """Show one run date's tagged articles without writing them."""
    lake, run_date = call.lake, call.options.run_date
    result = silver.load_news(lake.bronze, lake, call.tagger(), run_date, preview=True)
    result.rows.show()
    return result


@command("silver-backfill", SILVER_TABLE, IMPACT_MODEL)
def backfill_silver(call: CommandContext) -> JobResult:
    """Backfill one silver table from historical data."""
    bronze, lake = call.lake.bronze, call.lake
    return {
        "prices": lambda: silver.backfill_prices(bronze, lake),
        "companies": lambda: silver.backfill_companies(
            bronze, lake, call.inputs["ticker_book"]
        ),
        "macro": lambda: silver.load_macro(bronze, lake, load=LoadType.BACKFILL),
        "news": lambda: silver.backfill_news(bronze, lake, call.tagger()),
    }[call.options.table]()


@command(
    "gold", choice_argument("table", "dim_company", "fact_prices", "news"), RUN_DATE
)
def update_gold(call: CommandContext) -> JobResult:
    """Incrementally update one gold table for one run date."""
    return {
        "dim_company": gold.merge_dim_company,
        "fact_prices": gold.upsert_fact_prices,
        "news": gold.append_news,
    }[call.options.table](call.lake, call.options.run_date)


@command(
    "gold-rebuild",
    choice_argument(
        "table",
        "dim_date",
        "dim_country",
        "dim_company",
        "fact_macro",
        "fact_prices",
        "news",
    ),
)
def rebuild_gold(call: CommandContext) -> JobResult:
    """Rebuild one gold table from all silver data."""
    return {
        "dim_date": gold.rebuild_dim_date,
        "dim_country": lambda lake: gold.rebuild_dim_country(
            lake, call.inputs["lookups"]
        ),
        "dim_company": gold.rebuild_dim_company,
        "fact_macro": gold.rebuild_fact_macro,
        "fact_prices": gold.rebuild_fact_prices,
        "news": gold.rebuild_news,
    }[call.options.table](call.lake)


@command("daily", RUN_DATE, STAGE, IMPACT_MODEL)
def daily(call: CommandContext) -> JobResult:
    """Load one run date from the landing zone through silver into gold."""
    run_date = call.options.run_date
    return runs.daily_load(
        call.lake, call.inputs, run_date, call.stages(), call.tagger()
    )


@command("backfill", STAGE, IMPACT_MODEL)
def backfill(call: CommandContext) -> JobResult:
    """Rebuild silver and gold from everything in the landing zone."""
    return runs.full_backfill(
        call.lake, call.inputs, stages=call.stages(), tagger=call.tagger()
    )


@command("payloads-to-gold", IMPACT_MODEL)
def payloads_to_gold(call: CommandContext) -> JobResult:
    """Land all fetched prices, macro data and news, and rebuild their silver and gold tables."""
    return runs.payloads_to_gold(call.lake, call.inputs, call.payloads(), call.tagger())


@command("bootstrap", IMPACT_MODEL)
def bootstrap_gold(call: CommandContext) -> JobResult:
    """Build gold directly from the bronze input tables, without storing their history."""
    return bootstrap.build_all_tables(
        BronzeTables(call.inputs), call.lake, call.inputs, call.tagger()
    )


@command(
    "compact", ("tables", {"nargs": "*", "metavar": "TABLE", "help": "default: all"})
)
def compact(call: CommandContext) -> JobResult:
    """Compact the files accumulated by table updates to speed up reads."""
    tables = call.lake.keyed_tables()
    names = call.options.tables or list(tables)
    if not tables.keys() >= set(names):
        raise SystemExit(f"The tables that can be compacted are: {', '.join(tables)}")
    return JobResult(
        {name: tables[name].compact() for name in names if tables[name].exists()}
    )


@command("upgrade")
def upgrade(call: CommandContext) -> JobResult:
    """Migrate tables from an earlier release by copying them into the current layout."""
    return JobResult(call.lake.upgrade())


@command("list-superseded")
def list_superseded(call: CommandContext) -> JobResult:
    """List the folders and files that can be removed once running queries have finished."""
    return JobResult({"superseded": call.lake.superseded()})


@command("load-reports", TICKER, DRY_RUN)
def load_reports(call: CommandContext) -> JobResult:
    """Index new reports, load their statements and flows, and backfill missing EBITDA."""
    ticker = call.options.ticker
    dry_run = call.options.dry_run
    return reports.load_reports(
        call.lake, call.inputs, call.payloads(), ticker, dry_run
    )


@command("setup-reports")
def setup_reports(call: CommandContext) -> JobResult:
    """Create any missing report tables."""
    return reports.create_tables(call.lake, call.inputs)


@command(
    "index-reports",
    choice_argument("source", "filings", "issuer-pages"),
    TICKER,
    DRY_RUN,
)
def index_reports(call: CommandContext) -> JobResult:
    """Add newly published annual reports to the catalog."""
    from_filings = call.options.source == "filings"
    find_reports = (
        catalog.reports_in_filings if from_filings else catalog.reports_on_issuer_pages
    )
    reports_df = find_reports(call.payloads(), call.inputs["lookups"])
    return reports.index_reports(
        call.lake, reports_df, call.options.ticker, call.options.dry_run
    )


@command("extract-reports", TICKER, YEAR, LIMIT, DRY_RUN)
def extract_reports(call: CommandContext) -> JobResult:
    """Load the statements and flows extracted from pending reports."""
    options = call.options
    return reports.extract_reports(
        call.lake,
        call.payloads(),
        options.ticker,
        options.year,
        options.limit,
        options.dry_run,
    )


@command("backfill-ebitda", TICKER, LIMIT, DRY_RUN)
def backfill_ebitda(call: CommandContext) -> JobResult:
    """Backfill missing EBITDA from second-pass extractions."""
    options = call.options
    return reports.backfill_ebitda(
        call.lake, call.payloads(), options.ticker, options.limit, options.dry_run
    )


@command("audit-flows")
def audit_flows(call: CommandContext) -> JobResult:
    """Warn about stored flow diagrams with cycles or amounts that do not reconcile."""
    return reports.audit_flows(
        call.lake.fin_flows.read(), call.lake.fin_statements.read()
    )


@command("publish-map", FILES)
def publish_map(call: CommandContext) -> JobResult:
    """Publish the asset, rail line and rail hub map layers."""
    return maps.publish_layers(call.lake, call.files_or_payloads(documents.map_layers))


@command(
    "export-flights",
    ("folder", {"help": "a folder that does not exist yet"}),
    RUN_DATE_FILTER,
)
def export_flights(call: CommandContext) -> JobResult:
    """Export each aircraft poll as a GeoJSON document."""
    return maps.export_flights(
        call.payloads(call.options.run_date), call.options.folder
    )


@command("train-impact", ("folder", {"help": "a folder that does not exist yet"}))
def train_impact(call: CommandContext) -> JobResult:
    """Train the impact model on the labelled headlines and save it."""
    return training.train_impact_model(call.inputs["bronze_news"], call.options.folder)


@command(
    "stream",
    choice_argument("job", "quotes", "companies", "articles", "late-news", "aircraft"),
    (
        "--every",
        {"help": "an interval such as '30 seconds' (default: catch up and stop)"},
    ),
    IMPACT_MODEL,
)
def stream(call: CommandContext) -> JobResult:
    """Run a streaming job on the landing zone; aircraft polls are read from <lake>/polls."""
    lake = call.lake
    read_stream = call.lake.bronze.stream
    polls = Inbox(lake.root / "polls", schemas.RAW_PAYLOADS)
    writer = {
        "quotes": lambda: jobs.latest_quotes(read_stream(PRICES), lake),
        "companies": lambda: jobs.company_history(read_stream(COMPANIES), lake),
        "articles": lambda: jobs.new_articles(read_stream(NEWS), lake, call.tagger()),
        "late-news": lambda: jobs.late_news(read_stream(NEWS), lake),
        "aircraft": lambda: jobs.aircraft_positions(polls.stream(), lake),
    }[call.options.job]()
    if call.options.every:
        writer.trigger(processingTime=call.options.every).start().awaitTermination()
    else:
        run_until_caught_up(writer)
    return JobResult({"stream": call.options.job})


@command(
    "query",
    (
        "name",
        {
            "choices": list(QUERIES),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
    ),
    (
        "--output",
        {"help": "write all rows as Parquet to this new folder (default: show a few)"},
    ),
)
def query(call: CommandContext) -> JobResult:
    """Run a predefined query on the --data folder, including any lakehouse stored there."""
    result_df = QUERIES[call.options.name](call.spark, call.options.data)
    if call.options.output:
        result_df.write.parquet(call.options.output)
    else:
        result_df.show()
    return JobResult({"query": call.options.name})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--lake", help="the folder of the lakehouse (default: the same)"
    )
    parser.add_argument(
        "--master", help="the Spark master (default: as spark-submit says)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, dry_run=False)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a step or a feed failed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.handler(
            CommandContext(build_session(master=options.master), options)
        )
    except runs.StepFailed as exc:
        log.exception("The run stopped at %s", exc.step)
        result = JobResult({"failed": exc.step})
    except LegacyLayoutError as exc:
        raise SystemExit(str(exc)) from None
    if options.dry_run:
        result.rows.show()
    print(json.dumps(result.metrics, default=str))
    return 1 if result.metrics.get("failed") else 0
