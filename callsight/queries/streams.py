"""Streaming jobs, each run on a replay of the dataset and restarted between input batches."""

from pyspark.sql import DataFrame, SparkSession

from callsight.models.acoustic import LinearEmotionModel
from callsight.models.keywords import KeywordModel
from callsight.operators.joins import anti_join
from callsight.sources.inputs import Dataset
from callsight.sources.workspace import Workspace
from callsight.streaming.alerts import raise_follow_up_alerts
from callsight.streaming.batches import Schedule
from callsight.streaming.completion import track_call_completion
from callsight.streaming.emotions import count_emotions_hourly, score_arriving_audio
from callsight.streaming.insights import (
    analyze_arriving_segments,
    load_arriving_responses,
    merge_arriving_registry,
)
from callsight.streaming.replay import RECORDINGS_PER_ROW_GROUP, simulate_stream, replay
from callsight.streaming.targets import current


def stream_audio_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of recordings and return the appended emotion rows."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("emotions", starting_as=dataset.emotion_history())
    segments = dataset.audio_segments()
    model = LinearEmotionModel.from_table(dataset.emotion_weights())
    input_dir = workspace.path("inbox")
    replay(
        lambda audio: score_arriving_audio(
            audio, segments, target.name, model, schedule
        ),
        simulate_stream(
            dataset.audio_files(),
            "modified_at",
            input_dir,
            rows_per_group=RECORDINGS_PER_ROW_GROUP,
        ),
    )
    emotions = (
        target.read().dropna(subset="audio_filename").drop("processing_timestamp")
    )
    return anti_join(emotions, "audio_filename", dataset.emotion_history())


def stream_emotion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of scores into hourly counts of emotions and scoring failures."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("hourly")
    replay(
        lambda scores: count_emotions_hourly(scores, target.name, schedule),
        simulate_stream(
            dataset.segment_scores().drop("embedding"),
            "scored_at",
            workspace.path("inbox"),
        ),
    )
    return target.read()


def stream_call_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze a stream of transcript segments and return the latest insight for each call."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("insights")
    log_table = workspace.table("segments").name
    model = KeywordModel.from_table(dataset.cue_words())
    replay(
        lambda segments: analyze_arriving_segments(
            segments, target.name, log_table, model, schedule
        ),
        simulate_stream(
            dataset.transcript_segments(), "created_at", workspace.path("inbox")
        ),
    )
    return current(spark, target.name).drop("raw_llm_response")


def stream_insight_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of hosted model responses and return the latest usable one for each call."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("insights")
    quarantine = workspace.table("quarantine")
    replay(
        lambda responses: load_arriving_responses(
            responses, target.name, quarantine.name, schedule
        ),
        simulate_stream(
            dataset.model_responses(), "responded_at", workspace.path("inbox")
        ),
    )
    return current(spark, target.name)


def stream_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of registry rows and corrections and return the updated insight table."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("insights", starting_as=dataset.insight_history())
    replay(
        lambda registry: merge_arriving_registry(registry, target.name, schedule),
        simulate_stream(
            dataset.call_registry(), "registered_at", workspace.path("inbox")
        ),
    )
    return current(spark, target.name)


def stream_call_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each call's streamed segments into bursts by creation time."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("bursts")
    segment_events = dataset.transcript_segments().select(
        "audio_filename", "created_at"
    )
    replay(
        lambda segments: track_call_completion(segments, target.name, schedule),
        simulate_stream(segment_events, "created_at", workspace.path("inbox")),
    )
    return current(spark, target.name).drop("batch_id")


def stream_follow_up_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow-up alerts raised from the acoustic score and text response streams."""
    dataset, workspace, schedule = _setup_stream(spark, data_dir)
    target = workspace.table("alerts")
    log_table = workspace.table("signals").name
    replay(
        lambda scores, responses: raise_follow_up_alerts(
            scores, responses, target.name, log_table, schedule
        ),
        simulate_stream(
            dataset.segment_scores().drop("embedding"),
            "scored_at",
            workspace.path("scores"),
        ),
        simulate_stream(
            dataset.model_responses(), "responded_at", workspace.path("answers")
        ),
    )
    return current(spark, target.name)


def _setup_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Workspace, Schedule]:
    workspace = Workspace(spark)
    parallelism = spark.sparkContext.defaultParallelism
    schedule = Schedule(workspace.path("checkpoint"), state_partitions=parallelism)
    return Dataset(spark, data_dir), workspace, schedule
