"""Test suffix-array deduplication against brute-force window counts."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsight.llm.batches import get_bytes_and_offsets
from callsight.llm.queries import repeat_digests
from callsight.llm.repeats import (
    RepeatTolerance,
    PassageRepeatSettings,
    ByteRepeatSettings,
    find_repeats,
    remove_repeats,
)
from callsight.llm.suffix_arrays import TieredSuffixIndex, find_minimizer_runs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    passages,
    generate_text,
    compute_expected_repeats,
)
from tests.support import assert_rows

SHORT_BYTES_STRATEGY = st.lists(st.sampled_from(b"\x00a\xff"), max_size=80).map(bytes)


def test_index_levels_double_stay_sorted_and_flag_all_repeats():
    data = np.random.default_rng(0).choice(np.array([0, 97, 255], np.uint8), 22_009)
    windows = [data[offset : offset + 10].tobytes() for offset in range(22_000)]
    index = TieredSuffixIndex(data, 10)
    for batch in np.split(np.arange(22_000), 11):
        index.add(batch)
    levels = [
        [] if level is None else [windows[offset] for offset in level]
        for level in index.levels
    ]
    assert [len(level) for level in levels] == [2_000, 4_000, 0, 16_000]
    assert all(level == sorted(level) for level in levels)
    counts = Counter(windows)
    assert index.repeated[:22_000].tolist() == [
        counts[window] > 1 for window in windows
    ]


@settings(deadline=None, database=None)
@given(st.lists(SHORT_BYTES_STRATEGY, min_size=1, max_size=4), st.integers(1, 8))
def test_minimizer_runs_cover_all_windows_and_repeats_share_a_seed(texts, seed_length):
    runs = list(
        zip(
            *find_minimizer_runs(
                *get_bytes_and_offsets(pa.array(texts)), 8, seed_length
            )
        )
    )
    covered = [
        (i, offset, seed)
        for i, start, size, seed in runs
        for offset in range(start, start + size)
    ]
    expected = [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 7)
    ]
    assert [(i, offset) for i, offset, _ in covered] == expected
    runs_per_seed = Counter(run[3] for run in runs)
    seed_by_window = {}
    for i, offset, seed in covered:
        window = texts[i][offset : offset + 8]
        assert window not in seed_by_window or (
            seed_by_window[window] == seed and runs_per_seed[seed] > 1
        )
        seed_by_window[window] = seed


def test_finds_repeats_in_sample_and_edge_case_rows(spark, sample_rows):
    shared = (
        "0123456789" + generate_text("shared", 200).encode("ascii", "ignore").decode()
    )
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        (5001, f"<{shared[:400]}>"),
        (5002, f"[{shared[:400]}]"),
        (5003, f"<{shared[500:899]}>"),
        (5004, f"[{shared[500:899]}]"),
        (5005, shared[:200]),
        (5006, shared[200:400]),
        (5007, "y" * 400),
        (5008, "z" * 401),
    ]
    actual = find_repeats(documents(spark, rows)).collect()
    assert_rows(actual, compute_expected_repeats(rows, 400))
    spans_by_doc = {row.doc_id: row.spans for row in actual}
    assert [spans_by_doc[doc_id] for doc_id in (5001, 5003, 5005, 5007, 5008)] == [
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


def test_finds_byte_repeats_when_skewed_shard_is_split(spark):
    passage = generate_text("common", 14)
    rows = [
        (
            i,
            f"{generate_text(i % 37, 7)} {passage[i % 5 :]} {generate_text(-i % 41, 7)}",
        )
        for i in range(120)
    ]
    config = ByteRepeatSettings(
        min_bytes=100, batch_suffixes=50, shard_suffixes=40, seed_bytes=400
    )
    assert_rows(
        find_repeats(documents(spark, rows), config),
        compute_expected_repeats(rows, 100),
    )


def test_digests_report_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    letters = " ".join(chr(ord("A") + n) for n in range(51))
    fifty_words = " ".join(map(str, range(50)))
    long_passage = generate_text("long passage", 90)
    shared = [letters, fifty_words, long_passage] * 2
    rows = [(n, f"<{n} {passage} {n}>") for n, passage in enumerate(shared)]
    rows += [(6, letters), (7, letters.replace(" ", "\r\n"))]
    rows += [(8, letters[:50]), (9, letters[50:]), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = repeat_digests(spark, str(tmp_path)).collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        + (bool(passage_spans), sum(stop - start for start, stop in passage_spans))
        for (doc_id, n_bytes, spans, retained), (_, passage_spans) in zip(
            compute_expected_repeats(rows, 400), passages(rows, 51)
        )
    ]
    assert_rows(actual, expected)
    byte_counts = {row.doc_id: (row.n_removed, row.n_passage_bytes) for row in actual}
    assert [byte_counts[n] for n in (0, 1, 6, 7, 8)] == [
        (0, 101),
        (0, 0),
        (0, 101),
        (0, 151),
        (0, 0),
    ]


def test_finds_passage_repeats_when_skewed_shard_is_split(spark):
    passage = generate_text("common", 14)
    rows = [
        (
            i,
            f"{generate_text(i % 37, 7)} {passage[i % 5 :]} {generate_text(-i % 41, 7)}",
        )
        for i in range(120)
    ]
    config = PassageRepeatSettings(
        min_words=16, batch_suffixes=50, shard_suffixes=400, seed_bytes=600
    )
    result_df = find_repeats(documents(spark, rows), passages=config)
    assert_rows(result_df.select("doc_id", "passages"), passages(rows, 16))


def test_removal_preserves_schema_and_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text("passage", 90)
    # The characters on each side of the passage share a UTF-8 byte, so the repeat includes it.
    rows = [
        (1, f"aé{passage}äb"),
        (2, f"cũ{passage}öd"),
        (3, f"{passage}\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (1, "ab", "spans"),
        (2, "cd", "spans"),
        (4, None, "spans"),
        (5, "", "spans"),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "spans"), expected)


def test_tolerance_keeps_only_spans_within_word_and_byte_limits(spark):
    def build_phrase(prefix, n_words):
        return " ".join(f"{prefix}{n:03}" for n in range(n_words))

    within_limits = [build_phrase("a", 50), build_phrase("b", 80).replace(" ", "-")]
    over_limit = [build_phrase("c", 51), build_phrase("d", 80).replace(" ", "-") + "-"]
    assert [len(span) for span in (*within_limits, *over_limit)] == [249, 399, 254, 400]
    spans = dict(enumerate([*within_limits, *over_limit] * 2))
    rows = [*((n, f"{n}{span}{n}") for n, span in spans.items()), (8, " " * 300)]
    deduplicated_df = remove_repeats(
        documents(spark, rows),
        ByteRepeatSettings(min_bytes=200),
        RepeatTolerance(50, 399),
    )
    expected = [
        (n, f"{n}{n}" if spans.get(n) in over_limit else text) for n, text in rows
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_rejects_zero_min_bytes():
    with pytest.raises(ValueError):
        ByteRepeatSettings(min_bytes=0)
