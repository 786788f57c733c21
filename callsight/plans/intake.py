"""Input validation for the audio folder and the diarized segments."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from callsight.functions.values import has_finite_times, speaker_role
from callsight.operators.groups import repeat_rows
from callsight.operators.recordings import catalogue
from callsight.sources.audio_folder import (
    HIDDEN_FILE_REASON,
    AudioSource,
    list_hidden_files,
    read_recordings,
)
from callsight.sources.inputs import Input, read_segments
from callsight.sources.shared import checkpoint, compact_and_checkpoint
from callsight.sources.tables import Table
from callsight.sources.wav import Decoder, parse_pcm16

_CONTENT_COLUMNS = ["audio_filename", "speaker", "text", "start_sec", "end_sec"]


def ingest_audio(
    spark: SparkSession,
    audio: AudioSource,
    target: str,
    quarantine: str,
    decode: Decoder = parse_pcm16,
) -> None:
    """Catalogue every recording in ``target``, and list the unreadable ones in ``quarantine``."""
    files = compact_and_checkpoint(catalogue(read_recordings(spark, audio), decode))
    Table(spark, target).replace(files.drop("reason"))
    undecodable = files.filter(F.col("reason").isNotNull()).select(
        "file_name", "reason"
    )
    if isinstance(audio, str) and (hidden_files := list_hidden_files(spark, audio)):
        hidden_file_rows = [(name, HIDDEN_FILE_REASON) for name in hidden_files]
        undecodable = undecodable.union(
            spark.createDataFrame(hidden_file_rows, undecodable.schema)
        )
    Table(spark, quarantine).replace(undecodable)


def validate_segments(
    spark: SparkSession, segments: Input, target: str, quarantine: str
) -> tuple[int, int]:
    """Write valid segments to ``target`` and the rest to ``quarantine``; return both row counts.

    A row is quarantined, with a ``reason``, if downstream jobs would drop it, attribute it to the
    wrong speaker or double-count it. Among duplicates, the earliest created row is accepted.
    """
    raw_segments = read_segments(spark, segments, defaults={"created_at": None})
    deduplicated = raw_segments.groupBy(_CONTENT_COLUMNS).agg(
        F.min("created_at").alias("created_at"), F.count("*").alias("copies")
    )
    validated = checkpoint(deduplicated.withColumn("reason", _rejection_reason()))
    is_valid = F.col("reason").isNull()
    rejected = validated.select(
        *_CONTENT_COLUMNS,
        F.coalesce("reason", F.lit("repeat")).alias("reason"),
        (F.col("copies") - is_valid.cast("int")).alias("copies"),
    ).filter(F.col("copies") > 0)
    return (
        Table(spark, target).replace(
            validated.filter(is_valid).select(raw_segments.columns)
        ),
        Table(spark, quarantine).replace(
            repeat_rows(rejected, "copies").drop("copy_index")
        ),
    )


def _rejection_reason() -> Column:
    def is_null_or_empty(column: str) -> Column:
        return F.coalesce(column, F.lit("")) == ""

    return (
        F.when(is_null_or_empty("audio_filename"), "no name")
        .when(~has_finite_times(), "no time")
        .when(F.col("start_sec") < 0, "negative start")
        .when(F.col("end_sec") <= F.col("start_sec"), "no length")
        .when(speaker_role().isNull(), "unknown speaker")
        .when(is_null_or_empty("text"), "no text")
    )
