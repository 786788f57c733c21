"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa

from tests.support import read_table_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "owner",
    "spans",
    "words",
    "label",
    "count",
    "digest",
    "score",
    "kept",
    "rest",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éßñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text, positions, seed):
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, generate_text("no id", 70)),
    (None, None),
    (9004, generate_text("twice", 90)),
    (9004, generate_text("twice", 90)),
    (9004, generate_text("same id", 60)),
    (9005, generate_text("long", 30_000)),
    (9006, "\x00 nul\x00 \U0001f600 日本語\xa0x  y\x85z\x1c"),
    (-(2**63), "x" * 3_000),
]


def documents(spark, rows):
    """Create a ``doc_id`` and ``text`` DataFrame, plus columns that collide with internal names."""
    columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    columns["doc_id"] = pa.array([row[0] for row in rows], pa.int64())
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def table(spark, **columns):
    """Create a DataFrame of integer columns; ``text``, ``role`` and ``license`` are strings."""
    column_types = defaultdict(
        pa.int64, text=pa.string(), role=pa.string(), license=pa.string()
    )
    arrays = {
        name: pa.array(values, column_types[name]) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(2)


def compute_holdout_recall(scored_df, data_dir, label_col, remainder, of):
    """Return the recall for each label on the held-out documents."""
    labels = {
        row["doc_id"]: row[label_col] for row in read_table_rows(data_dir, "labels")
    }
    hits_by_label = {0: [], 1: []}
    for row in scored_df.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % of == remainder)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if row.held_out and row.doc_id in labels:
            hits_by_label[labels[row.doc_id]].append(
                row.predicted == labels[row.doc_id]
            )
    return {label: sum(hits) / len(hits) for label, hits in hits_by_label.items()}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_near_duplicates(rows):
    """Cluster documents by the Jaccard similarity of their shingles. Ids must be distinct.

    Return each ``doc_id``, its shingle count, its cluster's smallest id and whether the ids match.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            d for shingle in doc_shingles for d in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                if clusters[other_id] is not clusters[doc_id]:
                    merged = clusters[other_id] | clusters[doc_id]
                    clusters.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (d, len(shingle_sets[d]), min(clusters[d]), d == min(clusters[d]))
        for d in shingle_sets
    ]


def compute_expected_repeats(rows, window_size):
    """Return each ``doc_id``, byte count, repeated spans and remaining bytes, by brute force."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(d[i : i + window_size]) for i in range(len(d) - window_size + 1)]
        for d in encoded_texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    results = []
    for (doc_id, _), data, doc_hashes in zip(rows, encoded_texts, hashes):
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        spans, remaining, start = [], b"", 0
        for is_repeated, run in groupby(repeat_mask):
            stop = start + len(list(run))
            spans += [(start, stop)] * is_repeated
            remaining = remaining + data[start:stop] * (1 - is_repeated)
            start = stop
        results.append((doc_id, len(data), spans, remaining))
    return results


def passages(rows, window_size):
    """Return each ``doc_id`` and the byte spans of its repeated word sequences, by brute force."""
    matches = [list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows]
    words = [tuple(match[0] for match in doc_matches) for doc_matches in matches]
    hashes = [
        [hash(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in words
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    results = []
    for (doc_id, _), doc_matches, doc_hashes in zip(rows, matches, hashes):
        spans = []
        for window_hash, first, last in zip(
            doc_hashes, doc_matches, doc_matches[window_size - 1 :]
        ):
            if counts[window_hash] > 1:
                overlaps = spans and first.start() < spans[-1][1]
                spans.append(
                    (spans.pop()[0] if overlaps else first.start(), last.end())
                )
        results.append((doc_id, spans))
    return results
