"""End-to-end tests that check the effect of each corpus pipeline stage on the output."""

from tokenizers import Tokenizer

import corpus_pipeline
from tapehouse.llm.inputs import load_default_tokenizer
from tapehouse.sources.tables import materialized
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

BENCHMARK_ITEM = random_text("benchmark item", 20)


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    items_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"])
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = random_text("long", 50_000)
    passage = random_text("passage", 60)
    clean_texts = {n: random_text(n) for n in range(5)}
    clean_texts |= {
        10: long_text,
        20: f"{random_text(20)} {passage}",
        None: random_text(9),
    }
    rows = [
        (n, f"Subscribe now\n{text}" if n in range(5) else text)
        for n, text in clean_texts.items()
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, "word " * 99),
        (10, long_text),
        (11, replace_words(long_text, 9)),
    ]
    rows += [
        (21, f"{random_text(21)} {passage} {random_text(22)}"),
        (23, passage),
        (30, f"{random_text(30)} {BENCHMARK_ITEM}"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "kept", "clean_text", "document", "leaks"
    )
    data_dir = write_tables(spark, tmp_path, docs_df)
    input_dtypes = docs_df.dtypes
    dropped_ids = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids_df = docs_df.select("doc_id")
        docs_df, _ = materialized(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    input_ids_df.exceptAll(docs_df.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [[6, 7, 8], [10, 11], [23], [30]]

    expected = clean_texts | {21: f"{random_text(21)} {random_text(22)}"}
    assert {
        row["doc_id"]: (row["text"], row["n_chars"], row["kept"])
        for row in collect_rows(docs_df)
    } == {doc_id: (text, len(text), "extra") for doc_id, text in expected.items()}
    reference_tokenizer = Tokenizer.from_str(load_default_tokenizer().definition)
    encoded_rows = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    assert {
        row["doc_id"]: reference_tokenizer.decode(row["token_ids"])
        for row in encoded_rows
    } == expected
    assert all(row["round_trips"] for row in encoded_rows)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    )
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
    assert result_df.isEmpty()


def test_downstream_stages_handle_null_and_empty_text_in_isolation(spark, tmp_path):
    docs_df = documents(spark, [(1, None), (2, ""), (3, random_text(3))])
    data_dir = write_tables(spark, tmp_path, docs_df)
    retained_ids = [
        collect_sorted_tuples(stage(spark, docs_df, data_dir), "doc_id")
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert retained_ids == [[(1,), (3,)], *[[(1,), (2,), (3,)]] * 3]
