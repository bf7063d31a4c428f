"""Scan a corpus for licences using only built-in Spark SQL functions.

Each paragraph is classified by joining its n-grams to the model weights. The weights table is
small enough to broadcast because its vocabulary comes entirely from the templates. A prediction is
confirmed only if the paragraph is also similar to one of the predicted family's templates.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    create_literal_df,
    sanitize_text,
    expand_struct,
    join_findings,
)
from tapehouse.llm.licenses.features import (
    PARAGRAPH_BREAK,
    hash_ngrams,
    split_paragraphs,
    template_similarity,
)
from tapehouse.llm.licenses.templates import UNKNOWN
from tapehouse.llm.licenses.training import LicenseModel
from tapehouse.sources.tables import materialized


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.75,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add each document's `license`, its confirmed `families`, and the supporting `notices`.

    A notice is a paragraph whose predicted class is a licence family. It holds the 0-based
    `paragraph` index, the `text`, the `family`, its `probability`, the `similarity` to the family's
    closest template, and a `confirmed` flag set when that reaches `min_similarity`. Notices flagged
    `only_reserves` (e.g. "All rights reserved") count only if the document has no other confirmed
    notice. `license` is the family of the most probable notice that counts, or "unknown" if there
    is none; ties go to the last family alphabetically. `paragraph_break` is a regular expression;
    the default keeps hard-wrapped lines in one paragraph.

    Null and empty texts get "unknown" and no notices. See the package documentation for how other
    edge cases are handled.
    """
    predictions_df, _ = materialized(
        _classify_paragraphs(split_paragraphs(documents, paragraph_break), model)
        .filter(F.col("family") != UNKNOWN)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("paragraph", "family", "probability")).alias(
                "notices"
            )
        )
    )
    templates, reservations = (
        F.from_json(
            F.lit(json.dumps(ngrams_by_family)), "map<string, array<array<long>>>"
        )
        for ngrams_by_family in (model.templates, model.reservations)
    )

    def verify_prediction(prediction: Column, text: Column) -> Column:
        def add_match_fields(similarities: Column) -> Column:
            similarity = F.array_max(similarities)
            is_confirmed, matches_template = (
                score >= min_similarity for score in (similarity, similarities[0])
            )
            return (
                prediction.withField("text", text)
                .withField("similarity", similarity)
                .withField("confirmed", is_confirmed)
                .withField("only_reserves", is_confirmed & ~matches_template)
            )

        template_groups = (
            lookup[prediction["family"]] for lookup in (templates, reservations)
        )
        return let(
            F.array(
                *[
                    _max_template_similarity(hash_ngrams(text), group)
                    for group in template_groups
                ]
            ),
            add_match_fields,
        )

    def build_notices(paragraphs: Column) -> Column:
        sorted_notices = F.sort_array("notices")
        return F.transform(
            sorted_notices,
            lambda notice: verify_prediction(notice, paragraphs[notice["paragraph"]]),
        )

    notices = F.when(
        F.isnotnull("notices"),
        let(F.split(sanitize_text(), paragraph_break), build_notices),
    )
    summary = let(notices.otherwise(F.array()), _summarise_notices)
    return expand_struct(join_findings(documents, predictions_df), summary)


def _classify_paragraphs(paragraphs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the `family` and its `probability` for each paragraph with an in-vocabulary n-gram."""
    weight_rows = [
        {"ngram": ngram, "weights": weights} for ngram, weights in model.weights.items()
    ]
    weights_df = create_literal_df(
        paragraphs_df.sparkSession, weight_rows, "ngram long, weights array<double>"
    )
    logits = [bias + F.sum(F.col("weights")[i]) for i, bias in enumerate(model.bias)]
    # The unique `serial` ID keeps duplicate rows from being summed together. Rounding the probability
    # below gives those duplicates identical results despite floating-point error.
    logits_df = (
        paragraphs_df.withColumn("serial", F.monotonically_increasing_id())
        .select(
            *DOC_KEY_COLUMNS,
            "paragraph",
            "serial",
            F.explode(hash_ngrams(F.col("text"))).alias("ngram"),
        )
        .join(F.broadcast(weights_df), "ngram")
        .groupBy(*DOC_KEY_COLUMNS, "paragraph", "serial")
        .agg(F.array(*logits).alias("logits"))
    )
    max_logit = F.array_max("logits")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    family = F.get(
        F.lit(list(model.classes)),
        (F.array_position("logits", max_logit) - 1).cast("int"),
    )
    return logits_df.withColumns(
        {"family": family, "probability": F.round(1 / sum_exp, 6)}
    )


def _max_template_similarity(paragraph: Column, templates: Column) -> Column:
    def compute_similarities(ngrams: Column) -> Column:
        return F.transform(
            templates, lambda template: template_similarity(ngrams, template)
        )

    return F.coalesce(F.array_max(let(paragraph, compute_similarities)), F.lit(0.0))


def _summarise_notices(notices: Column) -> Column:
    confirmed = F.filter(notices, lambda notice: notice["confirmed"])
    template_matches = F.filter(confirmed, lambda notice: ~notice["only_reserves"])
    confirmed = F.when(F.size(template_matches) > 0, template_matches).otherwise(
        confirmed
    )
    candidates = F.zip_with(
        confirmed["probability"],
        confirmed["family"],
        lambda probability, family: F.struct(probability, family.alias("family")),
    )
    return F.struct(
        F.coalesce(F.array_max(candidates)["family"], F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        notices.alias("notices"),
    )
