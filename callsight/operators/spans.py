"""Interval join between diarized segments and the samples of their recordings.

A span is a sample range on one side of a call, at the model sample rate. Spans are equi-joined to
audio blocks on the block in which the span starts. Only files with a span are decoded, only blocks
with a span are shuffled, and spans are deduplicated so that each is processed once, regardless of
how many segments share it.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from callsight.functions.signal import MODEL_SAMPLE_RATE, Resampler, resampled_length
from callsight.functions.values import has_finite_times, is_provider, integer_divide
from callsight.operators import joins
from callsight.operators.files import FileSet
from callsight.operators.probes import FeatureFn, FeatureExtractor
from callsight.operators.recordings import (
    BLOCK_SECONDS,
    Block,
    catalogue,
    cut_blocks,
    map_rows,
)
from callsight.schemas import build_schema
from callsight.session import task_count
from callsight.settings import AudioSettings
from callsight.sources.shared import checkpoint, checkpoint_with_metrics

SPAN_KEY = ["audio_filename", "side", "first_sample", "stop_sample"]

# Each row sent to a Python worker contains one block and at most this many spans.
SPANS_PER_BUNDLE = 128

# Fewer spans than this do not justify the overhead of a task.
MIN_SPANS_PER_TASK = 64

# About 1 GB of audio, which limits recomputation after an executor failure.
MAX_SPANS_PER_TASK = 10_000

# Only the hottest blocks need salting: any block beyond this limit has under 0.01% of the spans.
MAX_HOT_BLOCKS = 10_000

# Sample indices are clamped to this value, far beyond any recording, to prevent overflow.
_MAX_SAMPLE_INDEX = 2.0**60

_BLOCK_KEY = ["file_name", "block_index"]


def with_span(segments: DataFrame) -> DataFrame:
    """Add the ``SPAN_KEY`` columns and ``n_samples``, dropping segments with invalid timestamps.

    Timestamps are converted to sample indices in double precision and truncated toward zero. The
    provider is side 0 and all other speakers are side 1. A segment that ends before it starts
    becomes an empty span at its end position.
    """

    def to_sample_index(seconds_col: str) -> Column:
        raw_index = F.col(seconds_col) * MODEL_SAMPLE_RATE
        clamped = F.greatest(
            F.lit(-_MAX_SAMPLE_INDEX), F.least(raw_index, F.lit(_MAX_SAMPLE_INDEX))
        )
        return clamped.cast("long")

    start = to_sample_index("start_sec")
    stop = F.greatest(to_sample_index("end_sec"), F.lit(0))
    return segments.filter(has_finite_times() & (start >= 0)).withColumns(
        {
            "side": F.when(is_provider(), 0).otherwise(1),
            "first_sample": F.least(start, stop),
            "stop_sample": stop,
            "n_samples": stop - F.least(start, stop),
        }
    )


def mask_unneeded_spans(spans: DataFrame, is_needed: Column) -> DataFrame:
    """Set spans whose samples are not needed to zero length, so they are only bounds-checked."""
    first_sample = F.when(is_needed, F.col("first_sample")).otherwise(
        F.col("stop_sample")
    )
    return spans.withColumn("first_sample", first_sample)


def extract_span_features(
    spans: DataFrame,
    recordings: DataFrame,
    extractor: FeatureExtractor,
    settings: AudioSettings,
) -> DataFrame:
    """Return the ``spans`` within a decodable recording, with ``channel`` and extracted features.

    Spans must not be longer than ``settings.max_samples``. Empty spans get null features. The spans
    are checkpointed first because several steps reuse them and they are tiny relative to the audio.
    """

    def extract_from_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
        feature_fn = None
        null_features = (None,) * len(extractor.columns)
        for *block_fields, bundle in rows:
            feature_fn = feature_fn or extractor.start()
            yield from _extract_bundle_features(
                Block(*block_fields),
                bundle,
                settings.resample,
                feature_fn,
                null_features,
            )

    base_schema = build_schema(
        audio_filename=StringType(),
        side=IntegerType(),
        first_sample=LongType(),
        stop_sample=LongType(),
        channel=IntegerType(),
    )
    spans, (n_spans, n_files, max_name_bytes) = checkpoint_with_metrics(
        spans.hint("rebalance", "audio_filename"),
        F.approx_count_distinct(F.xxhash64(*SPAN_KEY)),
        F.approx_count_distinct("audio_filename"),
        F.coalesce(F.max(F.octet_length("audio_filename")), F.lit(0)),
    )
    needed_recordings = _with_needed_blocks(
        recordings, spans, n_files * (max_name_bytes + 48) + 8 * n_spans
    )
    n_tasks = _n_tasks(n_spans, task_count(spans.sparkSession))
    joined_df = _join_blocks_to_bundles(
        spans.select(SPAN_KEY).distinct(), needed_recordings, settings, n_tasks
    )
    return spans.join(
        map_rows(
            joined_df,
            extract_from_bundles,
            StructType([*base_schema, *extractor.columns]),
        ),
        SPAN_KEY,
    )


def _with_needed_blocks(
    recordings: DataFrame, spans: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the recordings that have spans, with the ``blocks`` in which those spans start.

    ``max_bytes`` is an upper bound on the size of the block lists, which are broadcast if it is
    within the broadcast limit.
    """
    files = FileSet(spans.select("audio_filename"), of_recordings=True)
    needed_blocks = spans.groupBy("audio_filename").agg(
        F.collect_set(_block_index()).alias("blocks")
    )
    join_hint = (
        "broadcast" if max_bytes <= joins.MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    candidates = recordings.select("file_name", "audio_bytes").filter(
        files.may_hold("file_name")
    )
    return candidates.join(
        needed_blocks.hint(join_hint), F.col("file_name") == F.col("audio_filename")
    )


def _block_index() -> Column:
    sample_index = F.greatest(
        F.least(F.col("first_sample"), F.col("stop_sample") - 1), F.lit(0)
    )
    return integer_divide(sample_index, BLOCK_SECONDS * MODEL_SAMPLE_RATE)


def _n_tasks(n_spans: int, n_cores: int) -> int:
    """Compute the task count from the number of spans.

    Spark would use the shuffle size, which is a poor proxy for the compute cost.
    """
    return max(
        min(n_spans // MIN_SPANS_PER_TASK, n_cores), n_spans // MAX_SPANS_PER_TASK, 1
    )


def _join_blocks_to_bundles(
    spans: DataFrame, recordings: DataFrame, settings: AudioSettings, n_tasks: int
) -> DataFrame:
    """Return rows pairing a ``Block`` with a size-limited ``bundle`` of the spans that start in it.

    Hot blocks are salted: the block is replicated once per salt value, each in a different task,
    and its spans are distributed across the replicas. Bundles are the build side of the join, so
    audio is never sorted or broadcast.
    """
    keyed_spans = spans.select(
        F.col("audio_filename").alias("file_name"),
        _block_index().alias("block_index"),
        F.struct(*SPAN_KEY[1:]).alias("span"),
    )
    block_id = F.xxhash64(*_BLOCK_KEY)
    hot_blocks = (
        keyed_spans.groupBy(block_id.alias("crowded_id"))
        .agg(F.ceil(F.count("*") / SPANS_PER_BUNDLE).alias("n_bundles"))
        .filter(F.col("n_bundles") > 1)
        .orderBy(F.desc("n_bundles"), "crowded_id")
        .limit(MAX_HOT_BLOCKS)
    )
    n_salts = F.least(F.coalesce("n_bundles", F.lit(1)), F.lit(n_tasks))
    join_keys = [*_BLOCK_KEY, "task"]

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = F.pmod(F.hash(*_BLOCK_KEY) + F.col("lane"), n_tasks).cast("int")
        return (
            df.join(F.broadcast(hot_blocks), block_id == F.col("crowded_id"), "left")
            .withColumn("lane", salt)
            .select(*df.columns, partition_id.alias("task"))
            .repartitionById(n_tasks, "task")
        )

    row_index = F.row_number().over(Window.partitionBy(*join_keys).orderBy("span")) - 1
    bundles = (
        repartition_with_salt(keyed_spans, F.pmod(F.xxhash64("span"), n_salts))
        .withColumn("bundle_index", integer_divide(row_index, SPANS_PER_BUNDLE))
        .groupBy(*join_keys, "bundle_index")
        .agg(F.collect_list("span").alias("bundle"))
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    blocks = repartition_with_salt(
        cut_blocks(recordings, settings.decode, settings.max_samples), all_salts
    )
    return blocks.join(bundles.hint("shuffle_hash"), join_keys).select(
        *Block._fields, "bundle"
    )


def _extract_bundle_features(
    block: Block,
    bundle: list[dict],
    resample: Resampler,
    feature_fn: FeatureFn,
    null_features: tuple,
) -> Iterator[tuple]:
    """Resample the bundle's sample range once per channel and extract features for each span."""
    total_samples = resampled_length(block.n_frames, block.sample_rate)
    in_bounds_spans = [
        tuple(span.values()) for span in bundle if span["stop_sample"] <= total_samples
    ]
    for channel in range(block.n_channels):
        spans = [
            span
            for span in in_bounds_spans
            if min(span[0], block.n_channels - 1) == channel
        ]
        bounds = [
            bound for _, start, stop in spans if stop > start for bound in (start, stop)
        ]
        offset = min(bounds, default=0)
        signal = (
            resample(block.excerpt(channel), offset, max(bounds)) if bounds else None
        )
        for side, start, stop in spans:
            features = (
                feature_fn(signal[start - offset : stop - offset])
                if stop > start
                else null_features
            )
            yield block.file_name, side, start, stop, channel, *features


def extract_chunked_span_features(
    spans: DataFrame,
    recordings: DataFrame,
    extractor: FeatureExtractor,
    settings: AudioSettings,
) -> DataFrame:
    """Split each distinct span into chunks and extract features for each chunk.

    Spans are split evenly into the fewest chunks of at most ``max_samples``. Each row contains the
    parent span's ``SPAN_KEY`` and ``n_pieces``, plus the chunk's ``offset`` within the span,
    ``n_samples``, ``channel`` and features. Chunks that extend past the end of the recording are
    dropped, so a span is in bounds if all of its chunks are present.
    """
    span_start = F.col("span_first")
    span_length = F.col("span_stop") - F.col("span_first")

    def get_chunk_start(chunk_index: Column) -> Column:
        return span_start + integer_divide(
            chunk_index.cast("decimal(19)") * span_length, F.col("n_pieces")
        )

    parent_spans = _drop_implausible_spans(
        spans, recordings, settings
    ).withColumnsRenamed({"first_sample": "span_first", "stop_sample": "span_stop"})
    n_chunks = integer_divide(span_length - 1, settings.max_samples) + 1
    chunks = (
        parent_spans.withColumn("n_pieces", F.greatest(n_chunks, F.lit(1)))
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_pieces") - 1))
        )
        .withColumns(
            {
                "first_sample": get_chunk_start(F.col("piece")),
                "stop_sample": get_chunk_start(F.col("piece") + 1),
            }
        )
    )
    return extract_span_features(chunks, recordings, extractor, settings).select(
        "audio_filename",
        "side",
        span_start.alias("first_sample"),
        F.col("span_stop").alias("stop_sample"),
        "n_pieces",
        (F.col("first_sample") - span_start).alias("offset"),
        (F.col("stop_sample") - F.col("first_sample")).alias("n_samples"),
        "channel",
        *extractor.columns.names,
    )


def _drop_implausible_spans(
    spans: DataFrame, recordings: DataFrame, settings: AudioSettings
) -> DataFrame:
    """Deduplicate spans and drop those that are implausibly long due to bad timestamps.

    Only spans longer than an hour are checked against their recording's duration here, which
    requires an extra read of those recordings.
    """
    spans = checkpoint(spans.select(SPAN_KEY).distinct())
    is_oversized = (
        F.col("stop_sample") - F.col("first_sample") > 3600 * MODEL_SAMPLE_RATE
    )
    oversized_spans = spans.filter(is_oversized)
    affected_files = FileSet(
        oversized_spans.select("audio_filename"), of_recordings=True
    )
    if not affected_files:
        return spans
    headers = catalogue(affected_files.select(recordings, "file_name"), settings.decode)
    join_condition = [
        F.col("audio_filename") == F.col("file_name"),
        F.col("stop_sample") <= (F.col("duration_sec") + 1) * MODEL_SAMPLE_RATE,
    ]
    return spans.filter(~is_oversized).unionByName(
        oversized_spans.join(headers, join_condition, "left_semi")
    )
