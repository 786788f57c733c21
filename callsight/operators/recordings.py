"""Catalogue recordings and split them into blocks and one-second clips.

An hour of audio is too large to shuffle as a single row, so all steps after the initial read work
on blocks of ``BLOCK_SECONDS``. Blocks store the original 16-bit frames, which for telephone audio
are one eighth the size of the resampled doubles computed from them.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from callsight.functions.signal import (
    MODEL_SAMPLE_RATE,
    AudioChunk,
    Resampler,
    get_kernel_radius,
    resampled_length,
)
from callsight.operators.files import FileSet
from callsight.operators.joins import anti_join
from callsight.operators.probes import FeatureExtractor
from callsight.schemas import build_schema
from callsight.session import task_count
from callsight.sources.shared import checkpoint
from callsight.sources.wav import Decoder, UndecodableAudio, parse_pcm16

BLOCK_SECONDS = 30

_BLOCK_SCHEMA = build_schema(
    file_name=StringType(),
    block_index=LongType(),
    sample_rate=IntegerType(),
    n_channels=IntegerType(),
    n_frames=LongType(),
    first_frame=LongType(),
    pcm=BinaryType(),
)


class Block(NamedTuple):
    """Interleaved PCM frames starting at ``first_frame``, with the full recording's header."""

    file_name: str
    block_index: int
    sample_rate: int
    n_channels: int
    n_frames: int
    first_frame: int
    pcm: memoryview

    def excerpt(self, channel: int) -> AudioChunk:
        samples = np.frombuffer(self.pcm, "<i2")[channel :: self.n_channels]
        return AudioChunk(samples, self.sample_rate, self.first_frame, self.n_frames)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
    rows_per_batch: int = 256,
) -> DataFrame:
    """Apply ``transform`` via ``mapInArrow`` to rows with large audio payloads.

    Binary values are passed as memoryviews for zero-copy slicing. Memoryviews in output rows are
    copied immediately: pyarrow never releases a view that it has converted, so each one would keep
    its entire recording in memory for the lifetime of the Python worker.
    """
    arrow_schema = to_arrow_schema(schema)

    def to_python_values(column: pa.Array) -> Iterable:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            return (
                memoryview(scalar.as_buffer() or b"").cast("B") for scalar in column
            )
        return column.to_pylist()

    def copy_memoryviews(row: tuple) -> list:
        return [
            bytes(value) if isinstance(value, memoryview) else value for value in row
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(to_python_values, batch.columns))
        )
        for output_rows in batched(
            map(copy_memoryviews, transform(input_rows)), rows_per_batch
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def catalogue(recordings: DataFrame, decode: Decoder = parse_pcm16) -> DataFrame:
    """Return each file's ``status`` and audio format, or the ``reason`` it cannot be decoded."""

    def read_headers(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, content in files:
            try:
                wave = decode(content)
                yield name, "ok", wave.sample_rate, wave.n_channels, wave.n_frames, None
            except UndecodableAudio as error:
                yield name, "undecodable", None, None, None, str(error)

    schema = build_schema(
        file_name=StringType(),
        status=StringType(),
        sample_rate=IntegerType(),
        n_channels=IntegerType(),
        n_frames=LongType(),
        reason=StringType(),
    )
    headers = map_rows(
        recordings.select("file_name", "audio_bytes"), read_headers, schema
    )
    duration = (F.col("n_frames") / F.col("sample_rate")).alias("duration_sec")
    return headers.select(*schema.names[:-1], duration, "reason")


def cut_blocks(
    recordings: DataFrame, decode: Decoder = parse_pcm16, overlap: int = 0
) -> DataFrame:
    """Split the decodable recordings into ``Block`` rows.

    Each block overlaps the next by ``overlap`` samples at the model sample rate, so a clip of up to
    that length fits entirely in the block where it starts. An empty recording yields one empty
    block. If ``recordings`` has a ``blocks`` column of block indices, only those are emitted.
    """
    files = recordings.select(
        "file_name", "audio_bytes", *{"blocks"} & set(recordings.columns)
    )
    return map_rows(
        files,
        lambda rows: _iter_blocks(rows, decode, overlap),
        _BLOCK_SCHEMA,
        rows_per_batch=8,
    )


def _iter_blocks(
    files: Iterator[tuple], decode: Decoder, overlap: int
) -> Iterator[Block]:
    for name, content, *block_filter in files:
        try:
            wave = decode(content)
        except UndecodableAudio:
            continue
        rate = wave.sample_rate
        n_frames = wave.n_frames
        frame_bytes = 2 * wave.n_channels
        step = BLOCK_SECONDS * rate
        margin = get_kernel_radius(rate) + 1
        for index, start in enumerate(range(0, max(n_frames, 1), step)):
            if block_filter and index not in block_filter[0]:
                continue
            first_frame = max(start - margin, 0)
            stop_frame = min(
                start + step + overlap * rate // MODEL_SAMPLE_RATE + margin, n_frames
            )
            pcm = wave.data[first_frame * frame_bytes : stop_frame * frame_bytes]
            yield Block(name, index, rate, wave.n_channels, n_frames, first_frame, pcm)


def extract_features_per_second(
    recordings: DataFrame,
    extractor: FeatureExtractor,
    resample: Resampler | None = None,
    decode: Decoder = parse_pcm16,
) -> DataFrame:
    """Apply ``extractor`` to every second of every channel of the decodable recordings.

    Clips use the model sample rate if ``resample`` is given, otherwise the file's native rate. The
    audio is not shuffled if the input has enough partitions to saturate the cluster. With fewer
    partitions (e.g. a few long recordings), blocks are first repartitioned across all cores.
    """

    def extract_from_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
        feature_fn = extractor.start()
        for block in map(Block._make, blocks):
            for channel in range(block.n_channels):
                for second_index, clip in _iter_seconds(block, channel, resample):
                    yield block.file_name, channel, second_index, len(
                        clip
                    ), *feature_fn(clip)

    base_schema = build_schema(
        file_name=StringType(),
        channel=IntegerType(),
        second_index=IntegerType(),
        n_samples=IntegerType(),
    )
    schema = StructType([*base_schema, *extractor.columns])
    files = recordings.select("file_name", "audio_bytes")
    spark = recordings.sparkSession
    if files.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return map_rows(
            files,
            lambda rows: extract_from_blocks(_iter_blocks(rows, decode, 0)),
            schema,
        )
    repartitioned_df = cut_blocks(files, decode).repartition(
        task_count(spark), "file_name", "block_index"
    )
    return map_rows(repartitioned_df, extract_from_blocks, schema)


def extract_features_with_errors(
    recordings: DataFrame, extractor: FeatureExtractor, decode: Decoder
) -> DataFrame:
    """Run ``extract_features_per_second``, adding a ``reason`` row for each file with no output."""
    features = checkpoint(
        extract_features_per_second(recordings, extractor, decode=decode)
    )
    skipped_names = checkpoint(
        anti_join(recordings.select("file_name"), "file_name", features)
    )
    skipped_recordings = FileSet(skipped_names, of_recordings=True).select(
        recordings, "file_name"
    )
    errors = (
        catalogue(skipped_recordings, decode)
        .select("file_name", "reason")
        .fillna("no samples")
    )
    return features.unionByName(errors, allowMissingColumns=True)


def _iter_seconds(
    block: Block, channel: int, resample: Resampler | None
) -> Iterator[tuple[int, np.ndarray]]:
    chunk = block.excerpt(channel)
    first_second = block.block_index * BLOCK_SECONDS
    rate = MODEL_SAMPLE_RATE if resample else block.sample_rate
    total_samples = (
        resampled_length(block.n_frames, block.sample_rate)
        if resample
        else block.n_frames
    )
    first_sample = first_second * rate
    stop_sample = min(first_sample + BLOCK_SECONDS * rate, total_samples)
    if stop_sample <= first_sample:
        return
    if resample:
        signal = resample(chunk, first_sample, stop_sample)
    else:
        signal = chunk.samples[
            first_sample - block.first_frame : stop_sample - block.first_frame
        ]
    for second_index, start in enumerate(range(0, len(signal), rate), first_second):
        yield second_index, signal[start : start + rate]
