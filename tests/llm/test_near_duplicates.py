"""Test near-duplicate clustering against exact Jaccard similarity."""

import random

import pyarrow as pa
import pytest

from callsight.llm.collisions import NearDuplicateSettings, compute_sketches
from callsight.llm.components import find_connected_components
from callsight.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    compute_expected_near_duplicates,
    generate_text,
    shingles,
    table,
)
from tests.support import assert_rows


def test_sketches_have_exact_set_sizes_and_estimate_jaccard_similarity():
    base_text = generate_text("base", 400)
    texts = [
        base_text,
        replace_words(base_text, range(0, 400, 25), 1),
        *(text or "" for _, text in EDGE_CASE_ROWS),
    ]
    shingle_sets, signatures = compute_sketches(
        pa.array(texts), NearDuplicateSettings(coordinates=900)
    )
    assert shingle_sets.sizes.tolist() == [len(shingles(text)) for text in texts]
    left, right = map(shingles, texts[:2])
    estimate = (signatures[0] == signatures[1]).mean()
    assert estimate == pytest.approx(len(left & right) / len(left | right), abs=0.05)


def test_collision_threshold_depends_on_false_negative_rate():
    assert (
        NearDuplicateSettings().min_collisions
        < NearDuplicateSettings(miss_chance=0.01).min_collisions
        < 72
    )
    assert NearDuplicateSettings(min_percent=100).min_collisions == 96
    with pytest.raises(ValueError):
        NearDuplicateSettings(coordinates=4)


def test_clusters_sample_with_threshold_boundaries_and_transitive_matches(
    spark, sample_rows
):
    boundary_words = generate_text("limit", 104).split()
    chain_words = generate_text("chain", 400).split()
    rows = [
        *sample_rows,
        (2001, " ".join(boundary_words)),
        (2002, " ".join(boundary_words[:79])),
        (2003, " ".join(boundary_words[26:])),
        (2004, "Two\tWORDS"),
        (2005, " two words\n"),
        (2006, "ÉÉ"),
        (2007, "éé"),
        *[
            (3000 + step * 7 % 30, " ".join(chain_words[10 * step :][:100]))
            for step in range(30)
        ],
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert_rows(actual, compute_expected_near_duplicates(rows))
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc[i] for i in (2002, 2003, 2005, 2007, 3029)] == [
        2001,
        2003,
        2004,
        2007,
        3000,
    ]


def test_cluster_split_across_blocks_stays_connected(spark):
    rng = random.Random(0)
    base_text = generate_text("crowd", 120)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 5)), i)
        for i in range(90)
    ]
    texts += [replace_words(text, [rng.randrange(120)], text) for text in texts[:60]]
    rows = list(enumerate(texts + texts[:1] * 50))
    assert_rows(
        find_near_duplicates(documents(spark, rows), block_texts=2),
        compute_expected_near_duplicates(rows),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_text("no id", 70)),
        (8, replace_words(generate_text("long", 30_000), [29_999], 0)),
    ]
    assert_rows(
        find_near_duplicates(documents(spark, rows)),
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (9001, 9002, 9003, None)],
            (None, 66, 7, False),
            (7, 66, 7, True),
            *[(9004, size, 9004, True) for size in (86, 86, 56)],
            (9005, 29_996, 8, False),
            (8, 29_996, 8, True),
            (9006, 1, 9006, True),
            (-(2**63), 1, -(2**63), True),
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 80)
    docs_df = documents(
        spark,
        [(2, text), (2, text), (3, replace_words(text, [0], 0)), (4, None), (5, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "key"), [(2, "key"), (4, "key"), (5, "key")]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_of_chain_and_cycle(spark):
    edges_df = table(
        spark, node=[*range(1, 9), 20, 21, 22, 30], root=[*range(8), 21, 22, 20, 30]
    )
    assert_rows(
        find_connected_components(edges_df),
        [*[(n, 0) for n in range(1, 9)], (21, 20), (22, 20)],
    )
