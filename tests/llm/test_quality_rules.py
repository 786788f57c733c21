"""Test quality rules against SQL, and the likelihood ratio against labels and known values."""

import math
import re

import pytest

from callsight.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from callsight.llm.queries import quality_check_results
from callsight.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import (
    assert_rows,
    assert_same_table,
    create_duckdb_connection,
    read_table_rows,
)


def test_sample_counts_match_sql_and_filtering_matches_labels(
    spark, sample_dir, capsys
):
    result_df = quality_check_results(spark, sample_dir)
    actual = result_df.toArrow()
    expected = create_duckdb_connection(sample_dir).sql(BASE_QUALITY_COUNTS)
    assert_same_table(
        actual.drop_columns(["kept", "log_ratio"]), expected.to_arrow_table()
    )
    quality_by_doc = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    for row in actual.to_pylist():
        if row["base_failed"] or row["doc_id"] in quality_by_doc:
            assert row["kept"] == (
                not row["base_failed"] and quality_by_doc[row["doc_id"]] == 1
            )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_computes_counts_for_known_examples_and_edge_case_rows(spark):
    repeated = generate_text("half", 15)
    filler = generate_text("rest", 30)
    counts_by_text = {
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "ab c d a bc d": (6, 8, 0, 0, 0, True),
        "é<|\n \né<|\n \né<|\r\né<|": (4, 12, 8, 2, 4, True),
        f"{repeated} {filler} {repeated}": (
            60,
            len(repeated * 2 + filler) - 57,
            0,
            0,
            30,
            False,
        ),
        f"{repeated} a {filler} {repeated} a": (
            62,
            len(repeated * 2 + filler) - 55,
            0,
            0,
            32,
            True,
        ),
    }
    edge_case_counts = [
        (doc_id, len(words), len("".join(words)), 0, 0, 0, len(words) < 50)
        for doc_id, words in (
            (doc_id, split_words(text)) for doc_id, text in EDGE_CASE_ROWS
        )
    ]
    expected = [
        (n, *counts) for n, counts in enumerate(counts_by_text.values())
    ] + edge_case_counts
    result_df = evaluate_quality(
        documents(spark, [*enumerate(counts_by_text), *EDGE_CASE_ROWS]),
        documents(spark, []),
    )
    assert_rows(result_df, [(*row, not row[-1], 0.0) for row in expected])


def test_drops_documents_below_min_log_ratio(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (2, "b")])
    trusted_df = documents(spark, [(3, "a")])
    high_ratio = round(math.log(2 / (4 / 3)), 6)
    low_ratio = round(math.log(1 / (5 / 3)), 6)
    rules = QualityRules(min_words=1, min_log_ratio=high_ratio)
    result_df = evaluate_quality(docs_df, trusted_df, rules).select(
        "doc_id", "log_ratio"
    )
    assert_rows(result_df, [(1, high_ratio), (2, low_ratio), (2, low_ratio)])
    filtered_df = drop_low_quality(docs_df, trusted_df, rules)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [(1,)])


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, []), documents(spark, [])).collect() == []


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError):
        QualityRules(buckets=2**30)
