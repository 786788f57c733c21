"""Reports on how emotions change within a call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import is_distress, is_scored
from callsight.functions.values import (
    has_finite_times,
    is_patient,
    integer_divide,
    share_of_group_total,
    speaker_role,
)
from callsight.operators.emotions import get_latest_emotions
from callsight.operators.groups import GroupOps, apply_per_group

CALL_KEY = "audio_filename"
MIN_EPISODE_SEGMENTS = 3

_SEGMENT_ORDER = ["start_sec", "end_sec", "role", "emotion_label"]


def emotion_transitions(emotions: DataFrame) -> DataFrame:
    """Count transitions between consecutive segments by speaker role and emotion."""

    def build_transitions(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        scored = _get_scored_segments(df, group_ops).select(CALL_KEY, *_SEGMENT_ORDER)
        with_previous = group_ops.previous(
            scored, _SEGMENT_ORDER, F.struct("role", "emotion_label")
        )
        return with_previous.filter(F.col("previous").isNotNull()).select(
            F.col("previous.role").alias("from_role"),
            F.col("previous.emotion_label").alias("from_label"),
            F.col("role").alias("to_role"),
            F.col("emotion_label").alias("to_label"),
        )

    transitions = apply_per_group(
        emotions.filter(speaker_role().isNotNull()), CALL_KEY, build_transitions
    )
    counts = transitions.groupBy(transitions.columns).agg(
        F.count("*").alias("n_transitions")
    )
    share = share_of_group_total("n_transitions", "from_role", "from_label", "to_role")
    return counts.withColumn("share", share)


def distress_episodes(
    emotions: DataFrame, min_segments: int = MIN_EPISODE_SEGMENTS
) -> DataFrame:
    """Find runs of at least ``min_segments`` consecutive distressed patient segments in each call."""

    def find_episodes(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        # Gaps and islands: segments in a run share the same count of preceding non-distress segments.
        non_distress_flag = (~is_distress()).cast("int")
        with_run_id = group_ops.running_total(
            _get_scored_segments(df, group_ops), _SEGMENT_ORDER, non_distress_flag
        )
        runs = (
            with_run_id.filter(is_distress())
            .groupBy(CALL_KEY, F.col("before").alias("run"))
            .agg(
                F.min("start_sec").alias("start_sec"),
                F.max("end_sec").alias("end_sec"),
                F.count("*").alias("n_segments"),
                F.avg("confidence").alias("mean_confidence"),
            )
            .filter(F.col("n_segments") >= min_segments)
        )
        index = (F.col("before") + 1).cast("int").alias("episode_index")
        return group_ops.running_total(runs, ["run"], F.lit(1)).select(
            CALL_KEY, index, *runs.columns[2:]
        )

    return apply_per_group(emotions.filter(is_patient()), CALL_KEY, find_episodes)


def patient_emotion_shift(emotions: DataFrame, findings: DataFrame) -> DataFrame:
    """Compare distress between the first and second half of each call's patient segments."""

    def count_distress_by_half(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        scored = _get_scored_segments(df, group_ops).select(CALL_KEY, *_SEGMENT_ORDER)
        position, n = F.col("before"), F.col("total")
        return (
            group_ops.running_total(scored, _SEGMENT_ORDER, F.lit(1))
            .filter(n >= 2)
            .groupBy(CALL_KEY)
            .agg(
                F.count("*").alias("n_segments"),
                F.count_if(is_distress() & (position < integer_divide(n, 2))).alias(
                    "early_distress"
                ),
                F.count_if(
                    is_distress() & (position >= n - integer_divide(n, 2))
                ).alias("late_distress"),
            )
        )

    early = F.col("early_distress")
    late = F.col("late_distress")
    trend = (
        F.when(late < early, "eased").when(late > early, "worsened").otherwise("steady")
    )
    shifts = apply_per_group(
        emotions.filter(is_patient()), CALL_KEY, count_distress_by_half
    ).withColumn("course", trend)
    return shifts.join(
        findings.select(F.col("file_name").alias(CALL_KEY), "resolved"),
        CALL_KEY,
        "left",
    )


def _get_scored_segments(emotions: DataFrame, group_ops: GroupOps) -> DataFrame:
    """Return the latest result for each segment, provided it is scored and has finite times."""
    valid = get_latest_emotions(group_ops.gather(emotions)).filter(
        is_scored() & has_finite_times()
    )
    return valid.withColumn("role", speaker_role()).select(
        CALL_KEY, *_SEGMENT_ORDER, "confidence"
    )
