"""Queries for news search, daily briefings and news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import briefing, prompts, search, signals
from tapehouse.plans import training
from tapehouse.queries.views import Views
from tapehouse.sources.files import create_scratch_folder


def news_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest articles matching each news request's ticker, topic, source and date range."""
    views = Views(spark, data_dir)
    articles = views.articles(reread=search.SEARCH_COLUMNS)
    return search.get_articles_for_requests(views["api_requests"], articles)


def briefing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 35 articles for each daily briefing."""
    views = Views(spark, data_dir)
    return briefing.select_candidate_articles(views.articles(), views["bronze_news"])


def briefing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's briefing candidates as a numbered list for the LLM prompt."""
    return briefing.build_prompt_contexts(briefing_candidates(spark, data_dir))


def briefing_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full prompt for each daily briefing in English and Russian."""
    return prompts.briefing_prompts(briefing_context(spark, data_dir))


def briefing_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bullets of the LLM-generated briefings and join each to the article it cites."""
    payloads = Views(spark, data_dir)["raw_payloads"]
    return briefing.parse_bullets_with_citations(
        payloads, briefing_candidates(spark, data_dir)
    )


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily news volume and authority-weighted sentiment per company."""
    return signals.compute_daily_sentiment(Views(spark, data_dir).articles())


def learned_impact_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labelled headlines and predict each article's impact."""
    model_path = (create_scratch_folder(spark) / "impact_model").path
    return training.train_impact_model(
        Views(spark, data_dir)["bronze_news"], model_path
    ).rows
