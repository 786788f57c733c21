"""Tests for physical plan properties that determine scalability. All test data is synthetic."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from callsight import schemas
from callsight.operators.groups import ChunkedGroupOps
from callsight.operators.joins import semi_join, anti_join, merge_rows
from callsight.operators.probes import FeatureExtractor
from callsight.operators.spans import extract_span_features, with_span
from callsight.queries import audio, models, reports, text
from callsight.session import session_settings
from callsight.settings import DEFAULT_AUDIO
from tests import sound
from tests.support import create_df

# These settings make Spark plan thousands of rows the way it would plan billions.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATASET_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def compute_max_partition_fraction(df, partition_id):
    sizes = [
        size
        for _, size in df.withColumn("_task", partition_id)
        .groupBy("_task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        audio.audio_run_summary,
        audio.long_segment_emotions,
        text.emotion_annotated_transcripts,
        text.keyword_model_answers,
        text.window_insights,
        reports.daily_sentiment_trend,
        reports.follow_up_top,
        reports.topic_outcomes,
        reports.unresolved_phrases_approx,
        models.emotion_label_drift,
        models.emotion_model_accuracy,
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_pending_files_anti_join_reads_only_file_names(spark, tiny_dir, plan_of):
    plan = plan_of(audio.pending_audio_files(spark, tiny_dir))
    assert "LeftAnti" in plan
    assert re.findall("ReadSchema: struct<(.*)>", plan) == ["audio_filename:string"] * 2


def test_scoring_reads_and_shuffles_audio_once(spark, tiny_dir, plan_of):
    plan = plan_of(audio.segment_model_scores(spark, tiny_dir))
    assert plan.count("audio_bytes:binary") == 1
    assert "ShuffledHashJoin" in plan
    assert not re.search(r"Exchange hashpartitioning\(file_name", plan)


def test_text_is_shuffled_once_and_responses_are_parsed_once(spark, tiny_dir, plan_of):
    plan = plan_of(
        text.keyword_model_answers(spark, tiny_dir).filter("call_topic = 'referral'")
    )
    assert [plan.count(op) for op in ("Exchange", "MapInArrow", "from_json")] == [
        1,
        1,
        1,
    ]


def test_follow_up_queue_applies_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(reports.provider_follow_up_queue(spark, tiny_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: semi_join(left, "key", right),
        lambda left, right: anti_join(left, "key", right),
        lambda left, right: merge_rows(left, right, ["key"], insert=False),
        lambda left, right: merge_rows(left, right, ["key"], insert=True),
    ],
    ids=["having", "lacking", "update", "upsert"],
)
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_triggers_skew_join_optimization(spark, plan_of, join, hot_key):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    joined = join(df, df.groupBy("key").agg(F.max("id").alias("id")))
    joined.toArrow()
    assert "skew=true" in plan_of(joined)


def test_running_total_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(50_000).selectExpr("'a' AS call", "1 AS time")
    totals = ChunkedGroupOps("call").running_total(df, ["time"], F.lit(1))
    summary = totals.selectExpr(
        "count(DISTINCT before)", "max(before) + 1", "min(total)"
    ).first()
    assert tuple(summary) == (50_000,) * 3
    assert (
        compute_max_partition_fraction(
            totals.filter("before >= 0"), F.spark_partition_id()
        )
        < 0.2
    )


def test_segments_of_one_short_recording_are_distributed_across_partitions(spark):
    recordings = [{"file_name": "a", "audio_bytes": sound.wav(sound.generate_noise(2))}]
    segments = [("a", "LEFT", "", n / 8000, 1.5) for n in range(4000)]
    partition_id_extractor = FeatureExtractor(
        schemas.build_schema(task=IntegerType()),
        lambda: lambda _: (TaskContext.get().partitionId(),),
    )
    spans = with_span(create_df(spark, schemas.SEGMENTS, segments))
    files = create_df(spark, schemas.RECORDINGS, recordings)
    assert (
        compute_max_partition_fraction(
            extract_span_features(spans, files, partition_id_extractor, DEFAULT_AUDIO),
            F.col("task"),
        )
        < 0.2
    )
