"""Source tables for the predefined queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tapehouse.operators import companies, macro, news, prices, statements
from tapehouse.operators.tagging import KeywordTagger, Tagger
from tapehouse.sources.bronze import BronzeTables, Dataset
from tapehouse.sources.files import checkpoint_to_storage
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse


class Views(Inputs):
    """Provides access to the input tables by name and to the gold tables.

    A gold table is read from storage if the jobs have built a lakehouse in the same folder.
    Otherwise it is derived from the bronze tables on the fly, using the same operators as the jobs.
    """

    @property
    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.root)

    def bronze(self, before: date | None = None) -> BronzeTables:
        return BronzeTables(self, before)

    def last_run_date(self, *datasets: Dataset) -> date | None:
        return max(self.bronze().run_dates(*datasets), default=None)

    def tagger(self) -> Tagger:
        return KeywordTagger(self["ticker_book"], self["lookups"])

    def bars(self, reread: Sequence[str] = ()) -> DataFrame:
        """Return one bar per ticker and day. Pass `reread` columns to checkpoint them for reuse."""
        if self.lake.fact_prices.exists():
            return self.lake.fact_prices.read()
        return _checkpoint_columns(
            prices.latest_revisions(
                prices.clean_lines_in_calendar(self["bronze_prices"])
            ),
            reread,
        )

    def bars_around(self, dates_df: DataFrame) -> DataFrame:
        """Return at least the bars for each `date` in `dates_df`, pruning other stored months."""
        if self.lake.fact_prices.exists():
            return self.lake.fact_prices.read(prices.collect_month_keys(dates_df))
        return self.bars()

    def latest_bars(self) -> DataFrame:
        """Return the latest bar for each ticker. Earlier dates do not need to be deduplicated."""
        return self._stored_or(
            "latest_bars",
            lambda: prices.latest_bars(
                prices.clean_lines_in_calendar(self["bronze_prices"])
            ),
        )

    def articles(self, reread: Sequence[str] = ()) -> DataFrame:
        """Return one tagged row per article. Pass `reread` columns to checkpoint them for reuse."""
        if self.lake.news_articles.exists():
            return news.get_original_articles(self.lake.news_articles.read())
        earliest_articles = news.keep_earliest_articles(
            news.clean_lines(self["bronze_news"])
        )
        return _checkpoint_columns(self.tagger()(earliest_articles), reread)

    def dim_company(self) -> DataFrame:
        def build_dim_company() -> DataFrame:
            bronze_df = self["bronze_companies"]
            ticker_book = self["ticker_book"]
            return companies.versions(
                companies.build_snapshots_with_stubs(bronze_df, ticker_book)
            )

        return self._stored_or("dim_company", build_dim_company)

    def fact_macro(self) -> DataFrame:
        return self._stored_or(
            "fact_macro",
            lambda: macro.build_macro_facts(macro.clean_lines(self["bronze_macro"])),
        )

    def readings(self) -> DataFrame:
        """Return all stored statement extractions for all reports."""
        return self._stored_or("fin_statements", lambda: self["fin_statements"])

    def flows(self) -> DataFrame:
        return self._stored_or("fin_flows", lambda: self["fin_flows"])

    def statements(self) -> DataFrame:
        return statements.get_current_statements(self.readings(), self["ticker_book"])

    def annual_statements(self) -> DataFrame:
        return statements.annual_statements(self.statements())

    def financials(self) -> DataFrame:
        return statements.convert_to_billions(self.annual_statements())

    def _stored_or(
        self, table_name: str, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        table = getattr(self.lake, table_name)
        return table.read() if table.exists() else fallback()


def _checkpoint_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return checkpoint_to_storage(df.select(*columns)) if columns else df
