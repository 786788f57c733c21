"""Processing status and segment counts per pending file, derived from segment validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators.emotions import get_pending_files
from callsight.operators.segments import SILENT, TOO_LONG, TOO_QUIET, TOO_SHORT, VALID

NO_AUDIO = "no audio"
UNDECODABLE = "undecodable"
UNUSABLE = "no valid segment"
WRITTEN = "written"
FILE_STATUSES = (NO_AUDIO, UNDECODABLE, UNUSABLE, WRITTEN)

_COUNT_COLUMN_TO_STATUS = {
    "n_valid": VALID,
    "n_too_short": TOO_SHORT,
    "n_too_long": TOO_LONG,
    "n_silent": SILENT,
    "n_too_quiet": TOO_QUIET,
}
# Maps each count column of ``summarize_files`` to the segment status it counts.
SEGMENT_COUNTS = _COUNT_COLUMN_TO_STATUS | {"n_out_of_bounds": "Out of bounds"}

_FILE = "audio_filename"


def get_pending_files_with_audio(
    segments: DataFrame, recordings: DataFrame, emotions: DataFrame
) -> DataFrame:
    """Return the pending files with ``n_stored``, the number of recordings with that file name."""
    recording_counts = recordings.groupBy(F.col("file_name").alias(_FILE)).agg(
        F.count("*").alias("n_stored")
    )
    return (
        get_pending_files(segments, emotions)
        .join(recording_counts, _FILE, "left")
        .fillna({"n_stored": 0})
    )


def add_marker_segments(segments: DataFrame, files: DataFrame) -> DataFrame:
    """Add one ``marker`` row per file: a zero-length segment at time 0.

    A marker is in bounds for any decodable recording, so the same audio pass identifies which
    recordings are decodable.
    """
    zero = F.lit(0.0)
    markers = files.select(_FILE).withColumns({"start_sec": zero, "end_sec": zero})
    return segments.withColumn("marker", F.lit(False)).unionByName(
        markers.withColumn("marker", F.lit(True)), allowMissingColumns=True
    )


def summarize_files(files: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Return ``status``, the ``SEGMENT_COUNTS`` columns and ``n_written`` for each file.

    ``files`` comes from ``get_pending_files_with_audio``. If any file has audio, ``validated``
    holds the rows from ``add_marker_segments`` with their validation ``reason``.
    """
    if validated is None:
        validated = files.limit(0).withColumns(
            {"marker": F.lit(True), "reason": F.lit(VALID)}
        )
    reason = F.when(~F.col("marker"), F.col("reason"))
    status_counts = validated.groupBy(_FILE).agg(
        F.count(reason).alias("n_in_bounds"),
        *[
            F.count_if(reason == value).alias(name)
            for name, value in _COUNT_COLUMN_TO_STATUS.items()
        ],
    )
    n_in_bounds = F.col("n_in_bounds")
    status = (
        F.when(F.col("n_stored") == 0, NO_AUDIO)
        .when(n_in_bounds.isNull(), UNDECODABLE)
        .when(F.col("n_valid") == 0, UNUSABLE)
        .otherwise(WRITTEN)
    )
    return files.join(status_counts, _FILE, "left").select(
        _FILE,
        status.alias("status"),
        "n_segments",
        *[F.zeroifnull(name).alias(name) for name in _COUNT_COLUMN_TO_STATUS],
        F.zeroifnull(F.col("n_segments") - n_in_bounds).alias("n_out_of_bounds"),
        F.when(F.col("n_valid") > 0, n_in_bounds).otherwise(0).alias("n_written"),
    )
