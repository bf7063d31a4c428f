"""A trained classifier that replaces the keyword rule for headline sentiment (impact)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.text import empty_if_null
from tapehouse.operators.news import keep_earliest_articles, filter_valid_lines
from tapehouse.operators.tagging import Tagger

IMPACT_LABELS = ["unknown", "positive", "negative", "mixed"]
# Article ids are hashes, so these prefixes select a deterministic 25% holdout set.
TEST_ID_PREFIXES = ("0", "1", "2", "3")

# Feature hashing bounds the model size without truncating the vocabulary by frequency.
NUM_HASH_FEATURES = 2**20
# L1 regularization drops the many names and places that carry no sentiment signal.
_REG_PARAM = 0.01
_MAX_ITERATIONS = 25


def build_labelled_titles(raw_articles: DataFrame) -> DataFrame:
    """Return each article's earliest title and label with its `split`: train, test or unlabelled."""
    is_held_out = F.substring("article_id", 1, 1).isin(*TEST_ID_PREFIXES)
    split = F.when(
        F.col("reviewed_impact").isin(IMPACT_LABELS),
        F.when(is_held_out, "test").otherwise("train"),
    )
    return keep_earliest_articles(filter_valid_lines(raw_articles)).select(
        "article_id",
        "title",
        "reviewed_impact",
        split.otherwise("unlabelled").alias("split"),
    )


@dataclass(frozen=True)
class ImpactModel:
    """Multinomial logistic regression on title tokens. An empty pipeline predicts 'unknown'."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> ImpactModel:
        """Fit the model on `title` and `reviewed_impact`. The examples are scanned several times.

        Uses every feature that occurs in at least two titles, since one title shows no pattern.
        """
        label = F.array_position(F.lit(IMPACT_LABELS), F.col("reviewed_impact")) - 1
        tokenized = examples.select(
            _tokenize_title().alias("words"), label.alias("label")
        )
        vectorizer_model = CountVectorizer(
            inputCol="words",
            outputCol="features",
            minDF=2,
            binary=True,
            vocabSize=NUM_HASH_FEATURES,
        ).fit(tokenized)
        if not vectorizer_model.vocabulary:
            return cls(PipelineModel([]))
        classifier = LogisticRegression(
            family="multinomial",
            regParam=_REG_PARAM,
            elasticNetParam=1.0,
            maxIter=_MAX_ITERATIONS,
            probabilityCol="",
            rawPredictionCol="",
        )
        return cls(
            PipelineModel(
                [
                    vectorizer_model,
                    classifier.fit(vectorizer_model.transform(tokenized)),
                ]
            )
        )

    @classmethod
    def load(cls, path: str) -> ImpactModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.pipeline.save(path)

    def with_impact(self, articles: DataFrame) -> DataFrame:
        """Set `impact` to the class predicted from `title`."""
        if not self.pipeline.stages:
            return articles.withColumn("impact", F.lit("unknown"))
        predictions = self.pipeline.transform(
            articles.withColumn("words", _tokenize_title())
        )
        impact = F.get(F.lit(IMPACT_LABELS), F.col("prediction").cast("int"))
        return predictions.withColumn("impact", impact).drop(
            "words", "features", "prediction"
        )

    def in_place_of_rule(self, tagger: Tagger) -> Tagger:
        """Wrap `tagger`, keeping its other tags but overriding `impact` with this model's output."""
        return lambda articles: self.with_impact(tagger(articles))


def _tokenize_title() -> Column:
    """Split the title into hashed tokens. Upper-casing first equates pairs such as 'ß' and 'SS'."""
    words = F.regexp_extract_all(
        F.lower(F.upper(empty_if_null("title"))), F.lit(r"\p{L}+"), 0
    )
    return F.transform(
        words,
        lambda word: F.pmod(F.hash(word), F.lit(NUM_HASH_FEATURES)).cast("string"),
    )
