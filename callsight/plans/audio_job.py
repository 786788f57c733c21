"""Audio job: classify the emotion of every segment in the unprocessed recordings."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.models.acoustic import AcousticModel
from callsight.operators.accounts import (
    NO_AUDIO,
    SEGMENT_COUNTS,
    summarize_files,
    get_pending_files_with_audio,
    add_marker_segments,
)
from callsight.operators.emotions import to_emotion_schema, processing_timestamp
from callsight.operators.files import FileSet, split_into_batches
from callsight.operators.joins import semi_join
from callsight.operators.segments import VALID, classify_and_checkpoint
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.audio_folder import AudioSource, read_recordings
from callsight.sources.inputs import Input, emotion_table, read_segments
from callsight.sources.shared import checkpoint, checkpoint_with_metrics
from callsight.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass
class AudioRun:
    """Metrics for one run. ``processing_timestamp`` identifies the rows it wrote to the target.

    ``files_with_audio`` counts the ``files_pending`` that can be processed. ``files_done`` counts
    the processed files, whether or not they produced rows. ``files`` counts processed files and
    files without audio by status. ``segments`` counts the segments of decodable files by quality
    check result or as out of bounds. ``segments_failed`` counts valid segments the model failed on.
    """

    processing_timestamp: str
    files_pending: int
    files_with_audio: int
    files_done: int = 0
    rows_written: int = 0
    segments_failed: int = 0
    saves: int = 0
    files: Counter[str] = field(default_factory=Counter)
    segments: Counter[str] = field(default_factory=Counter)

    def add(self, file_summaries: DataFrame) -> None:
        """Add one batch's ``summarize_files`` output to the run metrics."""
        totals = file_summaries.groupBy("status").agg(
            F.count("*"), *map(F.sum, SEGMENT_COUNTS)
        )
        for status, n_files, *n_segments in totals.collect():
            self.files_done += n_files
            self.files[status] += n_files
            self.segments.update(dict(zip(SEGMENT_COUNTS.values(), n_segments)))
        self.saves += 1


def run_audio_job(
    spark: SparkSession,
    segments: Input,
    audio: AudioSource,
    target: str,
    model: AcousticModel,
    *,
    settings: AudioSettings = DEFAULT_AUDIO,
    clear: bool = False,
    files_per_save: int = 0,
    max_saves: int = 0,
    audit: str | None = None,
    only: DataFrame | None = None,
    record: Callable[[DataFrame], None] | None = None,
) -> AudioRun:
    """Append one row per in-bounds segment of each pending file to the emotion table ``target``.

    A file is pending until the target has a row with its name, so a rerun resumes without
    reprocessing committed files. A file without audio or without a valid segment stays pending.

    :param clear: overwrite the target, treating every file as pending. Existing rows stay
        readable until the first commit succeeds.
    :param files_per_save: files to commit per batch, to limit the work lost if a run is interrupted;
        0 commits once. Each batch is a separate Spark job and should saturate the cluster.
    :param max_saves: stop after this many batches; 0 means no limit.
    :param audit: table that receives every rejected or failed segment with the reason.
    :param only: ``file_name`` values to restrict the run to, such as newly arrived recordings.
        Rows for other files are skipped in every table.
    :param record: callback that receives the ``summarize_files`` output for the files without
        audio, and for each batch just before it is committed.
    :raises ModelUnavailable: if the model fails on every segment. Earlier commits are kept.
    """
    if clear and only is not None:
        raise ValueError(
            "clear and only together would remove the rows of all other files"
        )
    segments, recordings = read_segments(spark, segments), read_recordings(spark, audio)
    emotions = emotion_table(spark, target)
    processed = emotions.read().limit(0) if clear else emotions.read()
    available_files = recordings if only is None else checkpoint(only)
    if only is not None:
        requested_files = FileSet(available_files)
        segments, processed = (
            requested_files.select(df, "audio_filename") for df in (segments, processed)
        )

    pending, run = _init_run(segments, available_files, processed)
    if record:
        record(summarize_files(pending.filter("n_stored = 0")))
    if clear and not run.files_with_audio:
        emotions.replace(processed)
    file_names = pending.filter("n_stored > 0").select("audio_filename")
    for batch in islice(
        split_into_batches(file_names, run.files_with_audio, files_per_save),
        max_saves or None,
    ):
        batch_files = batch.select(pending, "audio_filename")
        batch_segments = add_marker_segments(
            batch.select(segments, "audio_filename").drop("created_at"), batch_files
        )
        classified_with_markers, n_failed = classify_and_checkpoint(
            batch_segments, recordings, model, settings
        )
        file_summaries = summarize_files(batch_files, classified_with_markers)
        classified = classified_with_markers.filter("NOT marker").drop("marker")
        if record:
            record(file_summaries)
        if audit:
            Table(spark, audit).append(
                _get_fallback_rows(classified, run.processing_timestamp)
            )
        emotion_rows = to_emotion_schema(
            filter_usable_files(classified), run.processing_timestamp, settings.max_text
        )
        write_batch = emotions.replace if clear and not run.saves else emotions.append
        run.rows_written += write_batch(emotion_rows)
        run.segments_failed += n_failed
        run.add(file_summaries)
        log.info(
            "%d of %d pending files with audio done",
            run.files_done,
            run.files_with_audio,
        )
    return run


def filter_usable_files(classified: DataFrame) -> DataFrame:
    """Return the classified segments of files that have at least one valid segment.

    Scoring spreads a file's rows across many small partitions. Rebalancing by file name avoids
    writing many small data files and keeps a typical recording within a single one.
    """
    usable = semi_join(
        classified, "audio_filename", classified.filter(F.col("reason") == VALID)
    )
    return usable.hint("rebalance", "audio_filename")


def _init_run(
    segments: DataFrame, available_files: DataFrame, processed: DataFrame
) -> tuple[DataFrame, AudioRun]:
    """Return the checkpointed ``get_pending_files_with_audio`` output and initial run metrics."""
    pending, (n_pending, n_with_audio, n_recordings) = checkpoint_with_metrics(
        get_pending_files_with_audio(segments, available_files, processed),
        F.count("*"),
        F.count(F.when(F.col("n_stored") > 0, 1)),
        F.coalesce(F.sum("n_stored"), F.lit(0)),
    )
    if n_recordings != n_with_audio:
        raise ValueError("several recordings share the name of a pending file")
    run = AudioRun(processing_timestamp(), n_pending, n_with_audio)
    run.files[NO_AUDIO] = n_pending - n_with_audio
    return pending, run


def _get_fallback_rows(classified: DataFrame, timestamp: str) -> DataFrame:
    unscored = classified.filter(F.col("confidence") == 0).drop(
        "emotion_label", "confidence"
    )
    return unscored.withColumn("processing_timestamp", F.lit(timestamp))
