"""Training job for the impact model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.impact import ImpactModel, build_labelled_titles
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.files import checkpoint_to_storage


def train_impact_model(lines: DataFrame, model_path: str) -> JobResult:
    """Train on the labelled headlines, save the model and report its accuracy on the test set.

    The result's rows contain each article's split and predicted impact.
    """
    titles = checkpoint_to_storage(build_labelled_titles(lines))
    model = ImpactModel.train(titles.filter(F.col("split") == "train"))
    model.save(model_path)
    predictions = model.with_impact(titles)
    is_correct = (F.col("impact") == F.col("reviewed_impact")).cast("double")
    scores = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_articles"), F.avg(is_correct).alias("accuracy")
    )
    return finish_job(
        "impact model",
        scores.first().asDict(),
        predictions.select("article_id", "split", "impact"),
    )
