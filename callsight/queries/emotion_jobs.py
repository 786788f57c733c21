"""Queries that run each emotion table job on a copy of the dataset's ``emotion_history``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.functions.emotion import is_distress
from callsight.models.acoustic import LinearEmotionModel
from callsight.plans import emotion_upkeep
from callsight.plans.audio_job import run_audio_job
from callsight.sources.inputs import Dataset, emotion_table
from callsight.sources.tables import Table
from callsight.sources.workspace import Workspace

MIN_FILES_PER_SAVE = 5


def audio_emotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audio job and return the rows appended for the pending files."""
    dataset, target = _setup_job(spark, data_dir)
    run = run_audio_job(*_job_args(dataset, target))
    return _read_run_output(target, run.processing_timestamp)


def audio_emotion_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emotion table after a full refresh that rescores every stored recording."""
    dataset, target = _setup_job(spark, data_dir)
    run_audio_job(*_job_args(dataset, target), clear=True)
    return target.read().drop("processing_timestamp")


def audio_emotion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the audio job after its first commit, resume it and return row counts per file.

    The batch size is a third of the stored recordings, so the batch count does not grow with the data.
    """
    dataset, target = _setup_job(spark, data_dir)
    job_args = _job_args(dataset, target)
    files_per_save = max(MIN_FILES_PER_SAVE, dataset.audio_files().count() // 3)
    run_audio_job(*job_args, files_per_save=files_per_save, max_saves=1)
    run_audio_job(*job_args, files_per_save=files_per_save)

    confidence = F.col("confidence")
    existing_files = (
        dataset.emotion_history()
        .select("audio_filename", F.lit(False).alias("is_new"))
        .distinct()
    )
    return (
        target.read()
        .dropna(subset="audio_filename")
        .groupBy("audio_filename")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if((confidence > 0) & (confidence <= 1)).alias("n_scored"),
            F.count_if(is_distress()).alias("n_distress"),
        )
        .join(existing_files, "audio_filename", "left")
        .fillna({"is_new": True})
    )


def emotion_load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a hosted model's logged logits and return the rows appended for the pending files."""
    dataset, target = _setup_job(spark, data_dir)
    scores = dataset.segment_scores()
    timestamp = emotion_upkeep.load_scores(
        spark, dataset.audio_segments(), scores, target.name
    )
    return _read_run_output(target, timestamp)


def emotion_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emotion table deduplicated to the latest result per segment."""
    _, target = _setup_job(spark, data_dir)
    emotion_upkeep.deduplicate_emotions(spark, target.name)
    return target.read()


def emotion_table_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audio job and deduplication on a legacy table with ``start`` and ``end`` columns."""
    dataset = Dataset(spark, data_dir)
    legacy_emotions = dataset.emotion_history().withColumnsRenamed(
        {"start_sec": "start", "end_sec": "end"}
    )
    target = Workspace(spark).table("emotions", starting_as=legacy_emotions)
    run_audio_job(*_job_args(dataset, target))
    emotion_upkeep.deduplicate_emotions(spark, target.name)
    return emotion_table(spark, target.name).read()


def emotion_redo_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore files with only fallback rows; return their new row counts and mean confidence."""
    dataset, target = _setup_job(spark, data_dir)
    failed_files = emotion_upkeep.redo_failed_files(*_job_args(dataset, target))
    aggregations = [
        F.count("*").alias("n_rows"),
        F.avg("confidence").alias("mean_confidence"),
    ]
    return failed_files.join(
        target.read().groupBy("audio_filename").agg(*aggregations), "audio_filename"
    )


def emotion_late_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments missing from processed files, with emotions for those backfilled."""
    dataset, target = _setup_job(spark, data_dir)
    late_segments = emotion_upkeep.append_late_segments(*_job_args(dataset, target))
    float_columns = ("start_sec", "end_sec", "confidence")
    return late_segments.withColumns(
        {column: F.col(column).cast("float") for column in float_columns}
    )


def _setup_job(spark: SparkSession, data_dir: str) -> tuple[Dataset, Table]:
    dataset = Dataset(spark, data_dir)
    return dataset, Workspace(spark).table(
        "emotions", starting_as=dataset.emotion_history()
    )


def _job_args(dataset: Dataset, target: Table) -> tuple:
    """Build the arguments shared by audio scoring jobs: session, segments, audio, target and model."""
    model = LinearEmotionModel.from_table(dataset.emotion_weights())
    return (
        dataset.spark,
        dataset.audio_segments(),
        dataset.audio_files(),
        target.name,
        model,
    )


def _read_run_output(target: Table, timestamp: str) -> DataFrame:
    run_rows = target.read().filter(F.col("processing_timestamp") == timestamp)
    return run_rows.drop("processing_timestamp")
