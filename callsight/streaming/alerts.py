"""Alerts for calls in which the patient sounded distressed and the issue was not resolved."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.answers import UNRESOLVED_WORDS
from callsight.functions.emotion import decode_emotion, is_distress
from callsight.functions.values import is_patient
from callsight.operators.groups import GroupOps, apply_per_group
from callsight.operators.insights import parse_logged_responses
from callsight.streaming.batches import Schedule, log_batch_and_read_history
from callsight.streaming.targets import ChangeType, StreamTarget

ALERT_WINDOW = timedelta(hours=24)

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_OPENS, _SCORE, _CLOSES = 0, 1, 2


def raise_follow_up_alerts(
    scores: DataFrame,
    responses: DataFrame,
    target: str,
    log_table: str,
    schedule: Schedule,
    window: timedelta = ALERT_WINDOW,
) -> StreamingQuery:
    """Upsert one alert per unresolved response whose call has distress scores within ``window``.

    ``log_table`` stores the signals from both streams, so either side may arrive first. A batch
    can affect only responses within one window of it, which in turn depend on scores within two
    windows, so the log is partitioned by week and all other weeks are pruned.
    """
    sink = StreamTarget(scores.sparkSession, target, "response_id", ChangeType.UPSERT)
    week = F.floor(F.unix_date(F.col("time").cast("date")) / 7).cast("int")
    margin_weeks = math.ceil(2 * window / timedelta(weeks=1))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_signals, history = log_batch_and_read_history(
            batch_df, batch_id, log_table, "file_name", week, margin_weeks
        )
        time_bounds = new_signals.agg(
            F.min("time").cast("string"), F.max("time").cast("string")
        ).first()
        min_time, max_time = (
            F.lit(bound).cast("timestamp_ntz") for bound in time_bounds
        )
        margin = F.when(F.isnull("response_id"), F.lit(2 * window)).otherwise(
            F.lit(window)
        )
        in_range_df = history.filter(
            F.col("time").between(min_time - margin, max_time + margin)
        )
        sink.write(alerts(in_range_df, window), batch_id)

    return schedule.start(signals(scores, responses), write_batch)


def signals(scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Union patient distress scores and unresolved responses.

    Every row has a ``file_name`` and ``time``; ``response_id`` is null for scores.
    """
    distress = (
        scores.filter(is_patient())
        .withColumns(decode_emotion(F.col("logits")))
        .filter(is_distress())
        .select(
            F.col("audio_filename").alias("file_name"), F.col("scored_at").alias("time")
        )
    )
    unresolved = (
        parse_logged_responses(responses)
        .filter(F.trim(F.lower("issue_resolved")).isin(*UNRESOLVED_WORDS))
        .select("file_name", F.col("responded_at").alias("time"), "response_id")
    )
    signals_df = distress.unionByName(unresolved, allowMissingColumns=True)
    return signals_df.dropna(subset=["file_name", "time"])


def alerts(signals_df: DataFrame, window: timedelta = ALERT_WINDOW) -> DataFrame:
    """Return the count and earliest time of the distress scores within ``window`` of each response.

    Uses a sweep line to avoid a range join between responses and scores. Scores and the bounds of
    each response's window are ordered by time per call, with a running count of preceding scores.
    The difference between the counts at the two bounds is the number of scores in the window, and
    the count at the lower bound is the index of the earliest one.
    """
    time = F.col("time")
    is_score = F.col("kind") == _SCORE

    def count_scores_in_windows(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        bounds = F.create_map(
            F.lit(_OPENS), time - window, F.lit(_CLOSES), time + window
        )
        event_map = F.when(
            F.isnull("response_id"), F.create_map(F.lit(_SCORE), time)
        ).otherwise(bounds)
        events = df.select(
            "file_name", "response_id", F.explode(event_map).alias("kind", "time")
        )
        timeline = group_ops.running_total(
            events, ["time", "kind"], is_score.cast("int")
        )
        windows = (
            timeline.filter(~is_score)
            .groupBy("response_id", "file_name")
            .agg(
                F.min("before").alias("before"),
                (F.max("before") - F.min("before")).alias("n_distress"),
            )
            .filter(F.col("n_distress") > 0)
        )
        indexed_scores = timeline.filter(is_score).select(
            "file_name", "before", time.alias("first_scored_at")
        )
        alerts_df = windows.join(indexed_scores, ["file_name", "before"])
        return alerts_df.select(
            "response_id", "file_name", "n_distress", "first_scored_at"
        )

    return apply_per_group(signals_df, "file_name", count_scores_in_windows)
