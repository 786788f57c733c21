"""Generate a dirty copy of a dataset for tests. All data quality issues are synthetic."""

import random
from datetime import datetime
from itertools import product
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.sound import generate_noise, wav

SKEWED_CALL_FILENAME = "recording.wav"

_UNMODIFIED_TABLES = [
    "audio_files",
    "branch_audio_files",
    "call_reviews",
    "cue_words",
    "emotion_weights",
]
_TABLES_TO_CORRUPT = [
    "transcript_segments",
    "audio_segments",
    "emotion_history",
    "insight_history",
    "call_registry",
    "model_responses",
    "segment_scores",
]
_EDGE_CASE_FILENAMES = ["", " ", "é [1] 'x'.wav", "\U0001f642.wav", "～.wav"]
_EDGE_CASE_TIMES = [nan, inf, -inf, -0.00001, 0.0, 1e30, -1e30, 5000.0]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    " NEGATIVE\t",
    "no\n",
    " No ",
    "a\x0bb",
    "é",
    "e",
    "one two three",
]
_EDGE_CASE_VALUES_BY_COLUMN = {
    "audio_filename": _EDGE_CASE_FILENAMES,
    "file_name": _EDGE_CASE_FILENAMES,
    "speaker": ["", "lEfT", "rIGHT", "RIGHT\n", "LEFT: x"],
    "text": [
        "",
        "\nright: awful\n",
        "İbill BILL² bill_copay",
        "\U0001f642" * 3001,
        "MIÉRCOLES",
    ],
    "start_sec": _EDGE_CASE_TIMES,
    "end_sec": _EDGE_CASE_TIMES,
    "confidence": [nan, inf, -0.5, 0.0, 1.0, 1.5],
    "emotion_label": ["", "Angry", "bored"],
    "processing_timestamp": [
        "",
        "2025-02-30T00:00:00",
        "2025-1-6",
        "2024-12-30x",
        " 2025-01-06",
    ],
    "overall_sentiment": _EDGE_CASE_TEXTS,
    "patient_sentiment": _EDGE_CASE_TEXTS,
    "call_topic": _EDGE_CASE_TEXTS,
    "issue_resolved": _EDGE_CASE_TEXTS,
    "logits": [[], [1.0], [0.0] * 8, [3e38, -3e38] * 4, [None] * 8],
    "reviewed_label": ["Angry"],
}


def write_dirty_dataset(source_dir, output_dir):
    """Add nulls, extreme values, duplicates and skew (one call gets about a third of the rows)."""
    rng = random.Random(7)
    for name in _UNMODIFIED_TABLES + _TABLES_TO_CORRUPT:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in _TABLES_TO_CORRUPT:
            hot_key = (
                "untitled.wav" if name == "emotion_history" else SKEWED_CALL_FILENAME
            )
            table = pa.Table.from_pylist(
                _generate_dirty_rows(table, hot_key, rng), table.schema
            )
        generate_extra_rows = {
            "audio_files": _generate_edge_case_audio_files,
            "audio_segments": _generate_edge_case_segments,
        }.get(name, list)
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(generate_extra_rows(), table.schema)]
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def _generate_edge_case_audio_files():
    """Return rows covering multi-block, empty and corrupt recordings and unusual sample rates."""
    half_silent = generate_noise(40, 8000, 2)
    half_silent[: 8000 * 22] = 0
    contents = {
        "several blocks.wav": wav(generate_noise(67.3, 11025, 2), 11025),
        "whole blocks.wav": wav(
            generate_noise(60, 8000), 8000, before_data=b"LIST\3\0\0\0abc\0"
        ),
        "high rate.wav": wav(generate_noise(33, 22050), 22050),
        "prime rate.wav": wav(generate_noise(31, 7919), 7919),
        "half silent.wav": wav(half_silent, 8000),
        "no frames.wav": wav(generate_noise(0)),
        "three channels.wav": wav(generate_noise(2, n_channels=3)),
        "cut off.wav": wav(generate_noise(2))[:-1],
    }
    modified_at = datetime(2025, 2, 1)
    return [
        {
            "file_name": name,
            "modified_at": modified_at,
            "byte_length": len(data),
            "audio_bytes": data,
        }
        for name, data in contents.items()
    ]


def _generate_edge_case_segments():
    starts = [0, 2, 22.5, 29.99995, 30, 52.5, 59, 60]
    durations = [-1, 0, 0.9999375, 1, 7.5, 7.5000625, 16, 38, 1e9]
    return [
        {
            "audio_filename": file["file_name"],
            "speaker": speaker,
            "start_sec": start,
            "end_sec": start + duration,
        }
        for file in _generate_edge_case_audio_files()
        for speaker, start, duration in product(["LEFT", None], starts, durations)
    ]


def _generate_dirty_rows(table, hot_key, rng):
    key_column = "file_name" if "file_name" in table.column_names else "audio_filename"
    rows = table.to_pylist()
    rows += [{**row, key_column: hot_key} for row in rng.sample(rows, len(rows) // 2)]
    for index, row in enumerate(rows):
        for column in row:
            if column in ("score_id", "response_id"):
                row[column] = index
            elif rng.random() < 0.03:
                row[column] = rng.choice(
                    [None, *_EDGE_CASE_VALUES_BY_COLUMN.get(column, [])]
                )
    duplicates = rng.sample(rows, len(rows) // 20) + [rows[-1]] * (len(rows) // 10)
    if "score_id" in table.column_names:
        duplicates = [
            {**row, "score_id": -index} for index, row in enumerate(duplicates, 1)
        ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))
