"""Tests for broadcast and join-based keyword matching, and for the trained impact model."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tapehouse.operators import impact, news
from tapehouse.operators.impact import ImpactModel
from tapehouse.operators.keywords import AhoCorasickMatcher, JoinMatcher, build_matcher
from tapehouse.operators.tagging import KeywordTagger
from tapehouse.plans.training import train_impact_model
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.schemas import TAGS
from tests.odd_tables import make_article
from tests.support import make_dataframe, physical_plan, collect_sorted_tuples


@pytest.fixture
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.mark.parametrize(
    ("limit", "kind"), [(1_000, AhoCorasickMatcher), (5, JoinMatcher)]
)
def test_matcher_finds_exactly_the_contained_keywords(spark, limit, kind):
    rng = random.Random(3)

    def make_random_text(max_length):
        return "".join(rng.choices("aaб ?📈\n", k=rng.randint(0, max_length)))

    texts = [make_random_text(40) for _ in range(150)] + [
        make_random_text(20_000) + "the very end"
    ]
    keywords = {make_random_text(9) for _ in range(200)} | {"very end", texts[0]}
    matcher = build_matcher(
        spark.createDataFrame([(k,) for k in keywords], "keyword string"), limit
    )
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    matches_df = matcher.with_hits(texts_df, F.col("text"), "hits")

    assert isinstance(matcher, kind)
    assert [
        set(hits) for _, hits in collect_sorted_tuples(matches_df, "id", "hits.keyword")
    ] == [
        {keyword for keyword in keywords if keyword and keyword in text}
        for text in texts
    ]


def test_tags_do_not_depend_on_whether_the_dictionary_is_broadcast(odd):
    articles_df = news.normalize(odd["bronze_news"])
    broadcast_df = KeywordTagger(odd["ticker_book"], odd["lookups"])(articles_df)
    joined_df = KeywordTagger(odd["ticker_book"], odd["lookups"], max_broadcast=1)(
        articles_df
    )
    assert "Exchange" not in physical_plan(broadcast_df)
    assert broadcast_df.columns == articles_df.columns + TAGS.names
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(broadcast_df)


def test_filtering_on_tags_evaluates_matcher_udf_once(odd):
    tagged_df = KeywordTagger(odd["ticker_book"], odd["lookups"])(
        news.normalize(odd["bronze_news"])
    )
    assert (
        physical_plan(tagged_df.filter("companies != ''")).count("ArrowEvalPython") == 1
    )


def test_whole_word_matching_ignores_keywords_inside_other_words(odd):
    articles_df = news.normalize(odd["bronze_news"]).filter(
        "article_id IN ('a2', 'a4')"
    )

    def collect_impacts(**options):
        tagged_df = KeywordTagger(odd["ticker_book"], odd["lookups"], **options)(
            articles_df
        )
        return collect_sorted_tuples(tagged_df, "article_id", "impact", "weight")

    assert collect_impacts() == [("a2", "mixed", 1), ("a4", "negative", 3)]
    assert collect_impacts(whole_words=True) == [
        ("a2", "mixed", 1),
        ("a4", "unknown", 3),
    ]


def test_empty_dictionary_yields_default_tags(odd):
    tagger = KeywordTagger(odd["ticker_book"].limit(0), odd["lookups"].limit(0))
    tags = collect_sorted_tuples(
        tagger(news.normalize(odd["bronze_news"])), "companies", "impact", "category"
    )
    assert set(tags) == {("", "unknown", "general")}


def make_headlines_df(spark, held_out_label):
    label_by_verb = {
        "soars": "positive",
        "sinks": "negative",
        "meets": "unknown",
        "wobbles": "mixed",
    }
    articles = [
        make_article(f"f{verb}{i}", f"Firm {verb} today", None, reviewed_impact=label)
        for verb, label in label_by_verb.items()
        for i in range(5)
    ]
    held_out_article = make_article(
        "0", "FIRM SINKS", None, reviewed_impact=held_out_label
    )
    return make_dataframe(spark, "bronze_news", [*articles, held_out_article])


def test_held_out_labels_are_used_for_evaluation_but_not_training(spark, tmp_path):
    correct_label_result = train_impact_model(
        make_headlines_df(spark, "negative"), str(tmp_path / "right")
    )
    wrong_label_result = train_impact_model(
        make_headlines_df(spark, "positive"), str(tmp_path / "wrong")
    )
    assert (
        correct_label_result.metrics["accuracy"],
        wrong_label_result.metrics["accuracy"],
    ) == (1.0, 0.0)
    assert collect_sorted_tuples(correct_label_result.rows) == collect_sorted_tuples(
        wrong_label_result.rows
    )


def test_saved_model_replaces_only_the_impact_rule(spark, odd, tmp_path):
    train_impact_model(make_headlines_df(spark, None), str(tmp_path / "model"))
    keyword_tagger = KeywordTagger(odd["ticker_book"], odd["lookups"])
    model_tagger = ImpactModel.load(str(tmp_path / "model")).in_place_of_rule(
        keyword_tagger
    )
    articles_df = news.normalize(
        make_dataframe(
            spark, "bronze_news", [make_article("x", "Alpha soars in war", None)]
        )
    )
    assert model_tagger(articles_df).columns == keyword_tagger(articles_df).columns
    assert collect_sorted_tuples(model_tagger(articles_df), "companies", "impact") == [
        ("AB", "positive")
    ]


@pytest.mark.parametrize("label", ["unknown", "negative"])
def test_single_class_training_data_yields_constant_prediction(spark, label):
    articles = [
        make_article(article_id, "Same words", None, reviewed_impact=label)
        for article_id in "abc"
    ]
    training_df = make_dataframe(spark, "bronze_news", articles)
    assert set(
        collect_sorted_tuples(
            ImpactModel.train(training_df).with_impact(training_df), "impact"
        )
    ) == {(label,)}


def test_vocabulary_is_not_truncated_by_frequency_rank(spark):
    word_expr = "translate(string(id % 300 * 1000 + n), '0123456789', 'abcdefghij')"
    training_df = spark.range(600).selectExpr(
        f"array_join(transform(sequence(0, 999), n -> {word_expr}), ' ') AS title",
        "'unknown' AS reviewed_impact",
    )
    with mock.patch.object(impact, "LogisticRegression"):
        vectorizer = ImpactModel.train(training_df).pipeline.stages[0]
    features_df = vectorizer.transform(
        training_df.select(F.array_distinct(impact._tokenize_title()).alias("words"))
    )
    assert all(
        len(words) == features.numNonzeros()
        for words, features in features_df.take(300)
    )
