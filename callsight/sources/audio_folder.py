"""Batch and streaming readers for a folder of recordings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.sources.folders import list_matching_files

log = logging.getLogger(__name__)

HIDDEN_FILE_REASON = "Spark does not read files whose names begin with _ or ."

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# A job's audio input: a folder, or a DataFrame with a unique ``file_name`` and ``audio_bytes``.
AudioSource = str | DataFrame


def read_recordings(spark: SparkSession, audio: AudioSource) -> DataFrame:
    """Read ``file_name`` and ``audio_bytes`` from a folder or DataFrame of recordings."""
    recordings = read_audio_folder(spark, audio) if isinstance(audio, str) else audio
    return recordings.select("file_name", "audio_bytes")


def read_audio_folder(
    spark: SparkSession, folder: str, *, pattern: str = "*", encoded_names: bool = False
) -> DataFrame:
    """Read each non-empty file directly in ``folder`` as one ``schemas.RECORDINGS`` row.

    A filter on ``file_name`` is pushed down to the file listing, so other files are never opened.
    Spark cannot read hidden files (see ``list_hidden_files``), so a warning is logged for them.
    Names that Spark or the file system rejects can be stored percent-encoded; set
    ``encoded_names`` to decode them.
    """
    if hidden_files := list_hidden_files(spark, folder):
        log.warning(
            "%s, such as %s: %d in %s",
            HIDDEN_FILE_REASON,
            hidden_files[0],
            len(hidden_files),
            folder,
        )
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(
        _file_name(encoded_names),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("byte_length"),
        F.col("content").alias("audio_bytes"),
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty files in ``folder`` that Spark skips as hidden until they are renamed."""
    return sorted(list_matching_files(spark, f"{folder}/[_.]*"))


def stream_file_names(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_name`` of each file that arrives in ``folder``, possibly with duplicates.

    Spark lists all files in a batch again for every name that contains a bracket or another glob
    character. The stream omits file content because it would be reread each time.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select(_file_name())
    )


def _file_name(is_encoded: bool = False) -> Column:
    name = _percent_decode(F.col("_metadata.file_name"))
    return (_percent_decode(name) if is_encoded else name).alias("file_name")


def _percent_decode(name: Column) -> Column:
    # Escape plus signs first: url_decode uses form encoding and would turn them into spaces.
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
