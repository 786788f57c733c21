"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import hashlib

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    table,
)
from tests.support import assert_rows, read_table_rows


def run_corpus_pipeline(spark, data_dir, rows, benchmark_items, trusted_ids):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, item_id=range(len(benchmark_items)), text=benchmark_items
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    labels = table(spark, doc_id=trusted_ids, quality=[1] * len(trusted_ids))
    labels.write.parquet(f"{data_dir}/labels.parquet")
    result = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            spark.read.parquet(f"{data_dir}/out/{name}.parquet").dtypes == docs.dtypes
        )
    return result


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = generate_text("passage", 80)
    short_passage = generate_text("brief", 51)
    benchmark_item = generate_text("item", 30)
    assert len(short_passage.encode()) < 400
    clean_docs = {n: generate_text(n, 200) for n in range(30)}
    dirty_docs = {
        101: generate_text(101, 200).upper().replace(" ", " # "),
        102: clean_docs[0],
        103: replace_words(clean_docs[1], [50], 0),
        104: f"{generate_text(104, 100)}.{passage}",
        105: f"{generate_text(105, 100)}!{passage}",
        106: f"{generate_text(106, 100)} {benchmark_item}",
        107: f"{generate_text(107, 100)} {benchmark_item}",
        108: f"{generate_text(108, 100)}.{short_passage}",
        109: f"{generate_text(109, 100)}!{short_passage}",
    }
    rows = [*clean_docs.items(), *dirty_docs.items(), *EDGE_CASE_ROWS]
    result = run_corpus_pipeline(
        spark, tmp_path, rows, [benchmark_item], [*clean_docs, 9005]
    )

    remaining_ids = [*clean_docs, *dirty_docs, None, 9004, 9004, 9004, 9005]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[101], [102, 103, 9004], [], [106, 107]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_rows = read_table_rows(f"{tmp_path}/out", name)
        assert_rows(
            [(row["doc_id"],) for row in stage_rows],
            [(doc_id,) for doc_id in remaining_ids],
        )
        assert all(row["n_chars"] == len(row["text"]) for row in stage_rows)

    original_texts = [
        (doc_id, text) for doc_id, text in set(rows) if doc_id in remaining_ids and text
    ]
    expected_texts = [
        (doc_id, text.removesuffix(passage).removesuffix(short_passage))
        for doc_id, text in original_texts
    ]
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts
    ]
    assert_rows(result.select("doc_id", "decoded_sha256"), expected)


def test_removes_shortest_51_word_repeat_and_keeps_50_word_boilerplate(spark):
    digits = " ".join(str(n % 10) for n in range(51))
    boilerplate = " ".join(map(str, range(10, 60)))
    assert len(digits) == 101 < len(boilerplate)
    suffixes = [f".{digits}", f"!{digits}", f".{boilerplate}", f"!{boilerplate}"]
    rows = [(n, generate_text(n, 60) + suffix) for n, suffix in enumerate(suffixes)]
    result = corpus_pipeline.cut_repeats(spark, documents(spark, rows), "")
    assert_rows(
        result.select("doc_id", "text"),
        [(n, text.removesuffix(digits)) for n, text in rows],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, [], [], []).collect() == []
