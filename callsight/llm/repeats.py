"""Exact substring deduplication: find and remove long byte strings repeated in a corpus.

Suffixes are partitioned into shards by a seed (minimizer) that depends only on their first window,
so matches never cross shards. Each shard inserts its suffixes in batches into a tiered index of
logarithmically many suffix arrays, which compares the actual bytes. Three optimizations keep
shuffles small and shard sizes bounded:

- Adjacent suffixes with the same seed are shuffled as one text segment, only if the seed recurs.
- Duplicate segments are counted before the shuffle and indexed once.
- Segments of a skewed seed, too frequent for one shard, are split again by longer seeds, up to the
  full window. The occurrences of a common passage are therefore never collected in a single task.

The same algorithm finds repeated passages, with windows measured in words instead of bytes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    list_offsets,
    concat_ranges,
    slices,
)
from callsight.llm.corpus import (
    row_key,
    settled,
    text_or_empty,
    select_texts,
    get_unique_column_name,
)
from callsight.llm.suffix_arrays import TieredSuffixIndex, find_minimizer_runs
from callsight.llm.symbols import ByteSymbols, WordSymbols
from callsight.operators.joins import join_lookup
from callsight.session import task_count

_SLICE_BYTES = 4 * 2**20
_Spans = list[tuple[int, int]]


@dataclass(frozen=True)
class ByteRepeatSettings:
    """Settings for finding repeated substrings of at least ``min_bytes`` bytes.

    The other fields bound per-task work and do not affect results. They set the suffixes per batch
    and per shard, and the total bytes of distinct segments above which a seed is split further.
    """

    min_bytes: int = 400
    batch_suffixes: int = 2**15
    shard_suffixes: int = 2**17
    seed_bytes: int = 2**16

    symbols = ByteSymbols

    def __post_init__(self) -> None:
        if (
            min(
                self.min_bytes,
                self.batch_suffixes,
                self.shard_suffixes,
                self.seed_bytes,
            )
            <= 0
        ):
            raise ValueError("all sizes of a repeat rule must be positive")

    @property
    def width(self) -> int:
        return self.min_bytes

    @property
    def seed_lengths(self) -> list[int]:
        width = self.min_bytes
        return sorted({width - width // 2, width - width // 25, width})


@dataclass(frozen=True)
class PassageRepeatSettings:
    """Settings for finding repeated passages of at least ``min_words`` words.

    See ``ByteRepeatSettings`` for the other fields.
    """

    min_words: int = 51
    batch_suffixes: int = 2**15
    shard_suffixes: int = 2**17
    seed_bytes: int = 2**16

    symbols = WordSymbols

    def __post_init__(self) -> None:
        if (
            min(
                self.min_words,
                self.batch_suffixes,
                self.shard_suffixes,
                self.seed_bytes,
            )
            <= 0
        ):
            raise ValueError("all sizes of a passage rule must be positive")

    @property
    def width(self) -> int:
        return self.min_words

    @property
    def min_bytes(self) -> int:
        return 2 * self.min_words - 1

    @property
    def seed_lengths(self) -> list[int]:
        return sorted({self.min_words - self.min_words // 2, self.min_words})


@dataclass(frozen=True)
class RepeatTolerance:
    """Size limits for common phrases. A repeated span within both limits is not removed."""

    max_words: int = 0
    max_bytes: int = 0

    def spares(self, span: bytes) -> bool:
        return len(span) <= self.max_bytes and len(span.split()) <= self.max_words


_RepeatSettings = ByteRepeatSettings | PassageRepeatSettings
DEFAULT_SETTINGS = ByteRepeatSettings()
NO_TOLERANCE = RepeatTolerance()


def find_repeats(
    docs: DataFrame,
    settings: ByteRepeatSettings = DEFAULT_SETTINGS,
    passages: PassageRepeatSettings | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    Texts are compared as UTF-8 bytes. A span (``start``, exclusive ``stop``) is a maximal range
    covered by substrings of ``min_bytes`` that also occur at another position, overlapping or not,
    in any document. Every occurrence is removed, so no tie-breaking is needed.

    Passing ``passages`` adds a column of that name with the byte spans covered by repeated
    sequences of ``min_words`` words, ignoring whitespace differences. These spans may be shorter
    than ``min_bytes`` and do not affect ``kept``.

    Null and empty texts have zero bytes, and long texts are not truncated. Duplicate rows count as
    repeats of each other, null ids are valid, and empty input returns an empty result.
    """
    annotated = _with_spans(
        select_texts(docs), "spans", _find_document_spans(docs, settings)
    )
    extra_cols = []
    if passages:
        annotated = _with_spans(
            annotated, "passages", _find_document_spans(docs, passages)
        )
        extra_cols = [F.coalesce("passages", F.array()).alias("passages")]
    data = F.col("text").cast("binary")
    spans = F.col("spans")
    return annotated.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        _remove_spans(
            data,
            spans,
            lambda text, doc_spans: b"".join(_split_around_spans(text, doc_spans)),
        ).alias("kept"),
        *extra_cols,
    )


def remove_repeats(
    docs: DataFrame,
    settings: ByteRepeatSettings = DEFAULT_SETTINGS,
    tolerance: RepeatTolerance = NO_TOLERANCE,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    Spans within ``tolerance`` are kept. A multi-byte character that overlaps a removed span is
    removed entirely, and documents reduced to only whitespace are dropped. Documents with nothing
    to remove are unchanged, including those with null text.
    """

    def strip_spans(text: bytes, spans: _Spans) -> bytes:
        to_remove = [
            (start, stop)
            for start, stop in spans
            if not tolerance.spares(text[start:stop])
        ]
        return "".join(
            part.decode(errors="ignore")
            for part in _split_around_spans(text, to_remove)
        ).encode()

    spans_col = get_unique_column_name(docs, "spans")
    cleaned_col = get_unique_column_name(docs, "rest")
    cleaned_text = _remove_spans(
        F.col("text").cast("binary"), F.col(spans_col), strip_spans
    ).cast("string")
    cleaned = _with_spans(
        docs, spans_col, _find_document_spans(docs, settings)
    ).withColumn(cleaned_col, cleaned_text)
    filtered = cleaned.filter(
        F.col(cleaned_col).eqNullSafe(F.col("text")) | F.col(cleaned_col).rlike(r"\S")
    )
    return filtered.withColumn("text", F.col(cleaned_col)).drop(spans_col, cleaned_col)


def _with_spans(docs: DataFrame, output_col: str, doc_spans: DataFrame) -> DataFrame:
    """Left join ``doc_spans`` as ``output_col``, which is null for documents without spans."""
    join_key = get_unique_column_name(docs, "owner")
    return docs.join(
        doc_spans.toDF(join_key, output_col), row_key() == F.col(join_key), "left"
    ).drop(join_key)


def _find_document_spans(docs: DataFrame, settings: _RepeatSettings) -> DataFrame:
    """Return the ``row_key`` and sorted spans of each document that contains repeats."""
    texts = docs.select(
        row_key().alias("owner"), text_or_empty().cast("binary").alias("data")
    )
    return settled(
        _merge_overlapping_spans(
            _find_repeated_spans(texts, settings, settings.seed_lengths)
        )
    )


def _find_repeated_spans(
    texts: DataFrame, settings: _RepeatSettings, seed_lengths: Sequence[int]
) -> DataFrame:
    """Return possibly overlapping spans (``owner``, ``start``, ``stop``) covering all repeats."""
    seed_length, *remaining_lengths = seed_lengths
    segments = settled(_find_candidate_runs(texts, settings, seed_length))
    digest = F.unhex(F.sha2("data", 256))
    length = F.octet_length("data").alias("length")
    grouped_segments = segments.groupBy("seed", digest.alias("owner"), length)
    segment_counts = settled(grouped_segments.agg(F.count("*").alias("copies")))

    n_suffixes = length - settings.min_bytes + 1
    seed_stats = segment_counts.groupBy("seed").agg(
        F.count("*").alias("n"), F.sum("length").alias("load")
    )
    distinct_segments = segments.select("seed", "data").distinct()
    colliding_segments = join_lookup(
        distinct_segments, seed_stats.filter("n > 1"), ["seed"], "inner"
    )
    candidates = settled(colliding_segments.withColumn("owner", digest))
    is_skewed = (
        F.col("load") > settings.seed_bytes if remaining_lengths else F.lit(False)
    )
    total_suffixes, has_skew = candidates.agg(
        F.zeroifnull(F.sum(n_suffixes)), F.bool_or(is_skewed)
    ).first()

    full_span = F.lit(0).alias("start"), F.col("length").alias("stop")
    spans = segment_counts.filter("copies > 1").select("owner", *full_span)
    spans = spans.union(
        _scan_shards(candidates.filter(~is_skewed), total_suffixes, settings)
    )
    if has_skew:
        spans = spans.union(
            _find_repeated_spans(
                candidates.filter(is_skewed), settings, remaining_lengths
            )
        )

    segment_spans = _merge_overlapping_spans(spans).withColumnRenamed("owner", "piece")
    occurrences = segments.select("owner", "offset", digest.alias("piece"))
    occurrence_spans = join_lookup(occurrences, segment_spans, ["piece"], "inner")
    return occurrence_spans.select("owner", "offset", F.inline("spans")).select(
        "owner",
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")],
    )


def _find_candidate_runs(
    texts: DataFrame, settings: _RepeatSettings, seed_length: int
) -> DataFrame:
    """Return ``owner``, ``offset``, ``seed`` and ``data`` for each window run whose seed recurs."""
    width = settings.width
    texts = texts.select("owner", "data").filter(
        F.octet_length("data") >= settings.min_bytes
    )
    owner_field = f"owner {texts.schema['owner'].dataType.simpleString()}"

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES, "data"):
            symbols = settings.symbols(batch["data"])
            text_idx, run_start, size, seed = find_minimizer_runs(
                symbols.hashes(), symbols.offsets, width, seed_length
            )
            start, stop = symbols.in_bytes(
                text_idx, run_start, run_start + size + width - 1
            )
            fields = [start, stop - start, seed]
            runs = pa.StructArray.from_arrays(fields, ["offset", "length", "seed"])
            run_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {"owner": batch["owner"], "runs": to_list_array(runs, run_offsets)}
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(
            batches, _SLICE_BYTES * (width - seed_length + 1) // width, "data"
        ):
            data, offsets = get_bytes_and_offsets(batch["data"])
            text_idx = np.repeat(
                np.arange(len(batch)), np.diff(list_offsets(batch["runs"]))
            )
            offset, length, seed = batch["runs"].flatten().flatten()
            starts, raw_bytes = offsets[text_idx] + offset.to_numpy(), data.tobytes()
            byte_ranges = map(
                slice, starts.tolist(), (starts + length.to_numpy()).tolist()
            )
            segments = pa.array(
                [raw_bytes[byte_range] for byte_range in byte_ranges], pa.binary()
            )
            owners = batch["owner"].take(text_idx)
            yield pa.record_batch(
                {"owner": owners, "offset": offset, "seed": seed, "data": segments}
            )

    runs_schema = (
        f"{owner_field}, runs array<struct<offset int, length int, seed long>>"
    )
    runs = settled(texts.mapInArrow(list_runs, runs_schema)).select(
        "owner", F.inline("runs")
    )
    recurring_seeds = runs.groupBy("seed").count().filter("count > 1")
    runs_by_owner = join_lookup(runs, recurring_seeds, ["seed"], "left_semi").groupBy(
        "owner"
    )
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("offset", "length", "seed"))
    ).alias("runs")
    return texts.join(settled(runs_by_owner.agg(sorted_runs)), "owner").mapInArrow(
        extract_segments, f"{owner_field}, offset int, seed long, data binary"
    )


def _scan_shards(
    segments: DataFrame, n_suffixes: int, settings: _RepeatSettings
) -> DataFrame:
    """Find repeats per shard among distinct segments with at most ``n_suffixes`` total suffixes."""
    width = settings.width

    def scan_shard(shard: pa.Table) -> pa.Table:
        symbols = settings.symbols(shard["data"].combine_chunks())
        codes, offsets = symbols.codes(), symbols.offsets
        suffixes = (
            concat_ranges(offsets[:-1], np.diff(offsets) - width + 1) * codes.itemsize
        )
        suffix_index = TieredSuffixIndex(codes.view(np.uint8), width * codes.itemsize)
        for batch_start in range(0, len(suffixes), settings.batch_suffixes):
            suffix_index.add(
                suffixes[batch_start : batch_start + settings.batch_suffixes]
            )
        repeat_pos = np.flatnonzero(suffix_index.repeated[:: codes.itemsize])
        segment_idx = np.searchsorted(offsets, repeat_pos, "right") - 1
        local_pos = repeat_pos - offsets[segment_idx]
        is_boundary = np.diff(repeat_pos + segment_idx, prepend=-2, append=-2) != 1
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        start, stop = symbols.in_bytes(
            segment_idx[is_first], local_pos[is_first], local_pos[is_last] + width
        )
        return pa.table(
            {
                "owner": shard["owner"].take(segment_idx[is_first]),
                "start": start,
                "stop": stop,
            }
        )

    n_shards = max(
        n_suffixes // settings.shard_suffixes + 1, 2 * task_count(segments.sparkSession)
    )
    sharded = segments.select(
        "owner", "data", F.pmod(F.xxhash64("seed"), n_shards).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(
        scan_shard, "owner binary, start int, stop int"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``owner``."""
    window = Window.partitionBy("owner").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_spans = spans.groupBy("owner").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    flagged = distinct_spans.select("owner", F.inline("spans")).withColumn(
        "apart", F.col("start") > prev_max_stop
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("island", F.count_if("apart").over(running_window))
    islands = numbered.groupBy("owner", "island")
    merged_span = F.struct(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).alias("span")
    sorted_spans = F.sort_array(F.collect_list("span")).alias("spans")
    return islands.agg(merged_span).groupBy("owner").agg(sorted_spans)


def _split_around_spans(text: bytes, spans: _Spans) -> list[bytes]:
    """Return the parts of ``text`` before, between and after the sorted ``spans``."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def _remove_spans(
    data: Column, spans: Column, remove_fn: Callable[[bytes, _Spans], bytes]
) -> Column:
    """Apply ``remove_fn`` to ``data`` where it has ``spans``. Only those texts are sent to Python."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = [
            doc_spans
            and remove_fn(
                text.as_py(), [(span["start"], span["stop"]) for span in doc_spans]
            )
            for text, doc_spans in zip(texts, span_lists.to_pylist())
        ]
        return pa.array(cleaned_texts, pa.binary())

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return F.coalesce(
        remove_spans_udf.asNondeterministic()(F.when(spans.isNotNull(), data), spans),
        data,
    )
