"""Round-trip digests for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callsight.llm.batches import slices
from callsight.llm.chat import parse_chatml_turns, unescape
from callsight.schemas import build_schema

_SLICE_BYTES = 4 * 2**20
_DIGEST_SCHEMA = build_schema(
    conv_id=LongType(),
    n_turns=LongType(),
    turns_sha256=StringType(),
    loss_chars=LongType(),
    loss_sha256=StringType(),
    formatted_chars=LongType(),
)


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Return one row of digests per conversation.

    ``formatted`` is the output of ``format_conversations`` using ``build_chatml_format``.
    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.

    Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so the parts of
    a longer conversation are shuffled to one task, which streams them one slice at a time.
    """
    staging_schema = StructType(
        [*formatted.schema, StructField("digests", _DIGEST_SCHEMA)]
    )
    staging_arrow_schema = to_arrow_schema(staging_schema)
    output_arrow_schema = to_arrow_schema(_DIGEST_SCHEMA)

    def hash_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            parts = batch.to_pylist()
            for part in parts:
                if part["n_parts"] == 1:
                    part.update(
                        digests=_compute_conversation_digests([part]),
                        text="",
                        loss_spans=None,
                    )
            yield pa.RecordBatch.from_pylist(parts, staging_arrow_schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (
            part
            for batch in slices(batches, _SLICE_BYTES)
            for part in batch.to_pylist()
        )
        for (_, digests), conversation_parts in groupby(
            parts, itemgetter("conv_id", "digests")
        ):
            yield digests or _compute_conversation_digests(conversation_parts)

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), output_arrow_schema)

    shuffled = formatted.mapInArrow(hash_single_part, staging_schema).repartition(
        "conv_id"
    )
    return shuffled.sortWithinPartitions("conv_id", "part").mapInArrow(
        finalize_digests, _DIGEST_SCHEMA
    )


def _compute_conversation_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["text"]
        for role, text in parse_chatml_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            stats["loss_chars"] += len(loss_text)
        stats["conv_id"] = part["conv_id"]
        stats["formatted_chars"] += len(formatted)
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
