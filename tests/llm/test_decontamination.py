"""Test benchmark decontamination against brute-force SimHash, Hamming and substring search."""

import math

import numpy as np
import pytest

from callsight.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_contamination,
)
from callsight.llm.queries import contamination
from callsight.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    table,
)
from tests.support import assert_rows, read_table_rows


def create_benchmark_df(spark, texts):
    return table(spark, item_id=range(len(texts)), text=texts)


def surround_with_random_text(passage, seed=0):
    return f"{generate_text(f'before {seed}', 30)} {passage} {generate_text(f'after {seed}', 30)}"


def test_fingerprint_is_weighted_bit_majority_of_word_hashes():
    rng = np.random.default_rng(0)
    word_hashes = rng.integers(0, 2**64, 700, np.uint64)
    word_hashes[300:400] = 2**64 - 1
    weights = np.where(np.arange(700) < 300, rng.choice([1, 3], 700), 3)
    bits = (word_hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    for size, fingerprints in compute_window_fingerprints(
        word_hashes, weights, [5, 64, 800]
    ):
        assert len(fingerprints) == max(701 - size, 0)
        for start, fingerprint in enumerate(fingerprints.view(np.uint64).tolist()):
            window_weights = weights[start : start + size]
            majority_bits = np.flatnonzero(
                2 * window_weights @ bits[start : start + size] > window_weights.sum()
            )
            assert fingerprint == sum(1 << bit for bit in majority_bits.tolist())


@pytest.mark.parametrize("radius", [0, 5, 8, 10])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << bit for bit in rng.permutation(64)[: n % 13].tolist())
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    actual = HammingIndex(fingerprints.view(np.int64), radius).search(
        queries.view(np.int64)
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*actual)) == set(zip(*expected))


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_rows
):
    items = read_table_rows(sample_dir, "benchmark")
    item_ids_by_doc = {
        d: [i["item_id"] for i in items if i["text"] in text] for d, text in sample_rows
    }
    result_df = contamination(spark, sample_dir).select(
        "doc_id", "contaminated", "matches.item_id"
    )
    assert any(item_ids_by_doc.values())
    assert_rows(
        result_df, [(doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()]
    )


def test_matches_exact_and_edited_items_of_varying_length(spark):
    items = [
        generate_text(f"item {length}", length) for length in (*range(5, 125), 3_000)
    ]
    uppercased = ["ß".join(part.upper() for part in item.split("ß")) for item in items]
    reformatted_rows = [
        (n, surround_with_random_text(item.replace(" ", ",\n"), n))
        for n, item in enumerate(uppercased)
    ]
    edited_rows = [
        (1000 + n, surround_with_random_text(replace_words(items[n], [12], 0)))
        for n in range(20, 120)
    ]
    truncated_rows = [
        (2000 + n, surround_with_random_text(items[n][: len(items[n]) // 2]))
        for n in range(120)
    ]
    docs_df = documents(spark, reformatted_rows + edited_rows + truncated_rows)
    result_df = find_contamination(
        docs_df,
        create_benchmark_df(spark, items),
        ContaminationSettings(bytes_per_pass=50_000),
    )
    item_ids_by_doc = dict(result_df.select("doc_id", "matches.item_id").collect())
    assert all(item_ids_by_doc[n] == [n] for n, _ in reformatted_rows)
    assert sum(item_ids_by_doc[n] == [n - 1000] for n, _ in edited_rows) >= 95
    assert not any(item_ids_by_doc[n] for n, _ in truncated_rows)


def test_downweights_shingles_shared_by_all_items(spark):
    instruction = generate_text("instruction", 60)
    items = [f"{instruction} {generate_text(n, 3)}" for n in range(20)]
    docs_df = documents(
        spark, [(1, surround_with_random_text(f"{items[0]} and {items[0]}"))]
    )
    (row,) = find_contamination(docs_df, create_benchmark_df(spark, items)).collect()
    shared_score = 56 * math.log(2) / (56 * math.log(2) + 3 * math.log(21))
    assert_rows(
        row.matches, [(0, 1.0, 30), *[(n, shared_score, 30) for n in range(1, 20)]]
    )


def test_large_benchmark_gives_same_matches_without_collect_or_extra_scans(
    spark, monkeypatch
):
    items = [
        f"{generate_text('instruction', 60)} {generate_text(n, 3 + 4 * n)}"
        for n in range(20)
    ]
    rows = [
        (n, surround_with_random_text(replace_words(item, [30] * (n % 2), n), n))
        for n, item in enumerate(items)
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    benchmark_df = create_benchmark_df(
        spark, [*items, generate_text("twice", 5), generate_text("no id", 20), None]
    )
    expected = find_contamination(docs_df, benchmark_df).collect()
    assert sum(row.contaminated for row in expected) >= 20
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda _: pytest.fail("the items were collected")
    )
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    actual = find_contamination(
        instrumented_df, benchmark_df, ContaminationSettings(bytes_per_pass=1_000)
    ).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    # The documents are scanned twice for the search and once more for the report.
    assert rows_read.value <= 3 * len(expected)


def test_handles_edge_case_rows(spark):
    duplicate_item = generate_text("twice", 20)
    suffix_item = " ".join(generate_text("long", 30_000).split()[-20:])
    cross_row_item = (
        f"{generate_text('twice', 90)[-60:]} {generate_text('same id', 10)}"
    )
    texts = [
        duplicate_item,
        duplicate_item,
        suffix_item,
        None,
        "",
        generate_text("no id", 4),
        cross_row_item,
    ]
    benchmark_df = table(spark, item_id=[1, 1, None, 3, 4, 5, 6], text=texts)
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (d, text is not None and (duplicate_item in text or suffix_item in text))
        for d, text in EDGE_CASE_ROWS
    ]
    result_df = find_contamination(docs_df, benchmark_df).select("doc_id", "n_items")
    assert_rows(
        result_df,
        [(doc_id, int(is_contaminated)) for doc_id, is_contaminated in expected],
    )
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, is_contaminated in expected if not is_contaminated],
    )


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, generate_text(1, 9))]), create_benchmark_df(spark, [])
    )
    assert_rows(result_df, [(1, False, 0, 0.0, [])])
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark, [generate_text(1, 9)])
    ).isEmpty()
