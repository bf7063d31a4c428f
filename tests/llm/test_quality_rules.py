"""Tests for the quality rules against the reference SQL and hand-computed cases."""

import duckdb

from tapehouse.llm import queries
from tapehouse.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assert_query_matches_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_pattern}'")
        expected = (
            connection.sql(queries.QUALITY_VERDICTS_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(
        collect_rows(queries.quality_verdicts(spark, str(data_dir))), expected
    )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir, "documents.parquet")


def test_edge_case_verdicts_match_reference_sql(spark, tmp_path):
    texts = [
        None,
        "",
        " \n\x0b",
        "one two",
        "a a a a",
        "😀 <x>\r\n😀 <x>\r\n\n\n",
        random_text(1, 200_000),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(2)),
        (3, random_text(3)),
        (3, random_text(3)),
    ]
    rows += [(9, f"menu\n{random_text(seed)}", None) for seed in (1, 2, 3, 4, 5, 5)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_query_matches_sql(spark, tmp_path, "documents.parquet/*.parquet")


def test_metrics_match_hand_computed_values(spark):
    text = "a b c #é\n\na b c #é\nx a b c\xa0y\n"
    (row,) = collect_rows(apply_quality_rules(documents(spark, [(1, text)])))
    assert [row[name] for name in METRIC_COLUMNS] == [12, 16, 2, 1, 8]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    notice = random_text("notice", 60)
    rows = [
        (n, f"Page {n} of  SITE\n{random_text(n, 100)}\n{notice}", "site")
        for n in range(5)
    ]
    rows += [(10, f"page 10 of site\n{notice}\n{random_text(10, 20)}", "site")]
    rows += [(11, f"{notice}\n{random_text(11, 20)}", "elsewhere")]
    rows += [(20 + n, random_text("copied"), "site") for n in range(9)]
    docs_df = with_clashing_columns(
        documents(spark, rows), "kept", "n_words", "removed_lines"
    )
    results_by_id = {
        row["doc_id"]: row for row in collect_rows(apply_quality_rules(docs_df))
    }

    assert [doc_id for doc_id, row in results_by_id.items() if not row["kept"]] == [10]
    assert (results_by_id[0]["removed_lines"], results_by_id[0]["clean_text"]) == (
        [0, 2],
        random_text(0, 100),
    )
    assert all(
        results_by_id[n]["clean_text"] == results_by_id[n]["text"] for n in (11, 20, 28)
    )
    assert_clashing_columns_passed_through(results_by_id.values())


def test_empty_corpus_returns_no_rows_and_plan_has_no_python_udfs(spark, sample_dir):
    assert collect_rows(apply_quality_rules(documents(spark, []))) == []
    plan = physical_plan(queries.quality_verdicts(spark, sample_dir))
    assert "Python" not in plan and "Arrow" not in plan
