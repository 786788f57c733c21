"""Sessionize segments to detect when a call completes and when late segments reopen it."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.operators.files import FileSet
from callsight.schemas import BURSTS
from callsight.sources.shared import checkpoint
from callsight.sources.tables import Table
from callsight.streaming.batches import Schedule
from callsight.streaming.targets import ChangeType, StreamTarget, current

CALL_KEY = "audio_filename"
SESSION_GAP = timedelta(minutes=30)


def track_call_completion(
    segments: DataFrame, target: str, schedule: Schedule, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain one row per burst: a session of a call's segments created at most ``gap`` apart.

    Every burst after a call's first is flagged ``reopened``. A late segment can merge two bursts,
    so each affected call's bursts are recomputed from its stored bursts and new segments. Rows
    store the ``batch_id`` that last changed them, which is used to detect a replayed batch. The
    table is therefore tied to a single stream checkpoint.
    """
    spark = segments.sparkSession
    Table(spark, target).ensure(BURSTS)
    table = StreamTarget(spark, target, CALL_KEY, ChangeType.REPLACE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = checkpoint(aggregate_time_slots(batch_df, gap))
        stored_bursts = checkpoint(
            FileSet(slots.select(CALL_KEY)).select(current(spark, target), CALL_KEY)
        )
        if stored_bursts.filter(F.col("batch_id") == batch_id).isEmpty():
            table.write(
                bursts(slots.union(stored_bursts.select(slots.columns)), gap), batch_id
            )

    return schedule.start(segments.select(CALL_KEY, "created_at").dropna(), write_batch)


def aggregate_time_slots(segments: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate segments to one row per call and tumbling window of length ``gap``.

    Segments in the same window always belong to the same burst. A call's slot count is bounded by
    elapsed time, regardless of how many segments it has.
    """
    slot = F.window("created_at", f"{gap.total_seconds()} seconds")
    slots = segments.groupBy(CALL_KEY, slot).agg(
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count("*").alias("n_segments"),
    )
    return slots.drop("window")


def bursts(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Merge time slots that overlap or are at most ``gap`` apart into bursts."""
    call_window = Window.partitionBy(CALL_KEY).orderBy("first_created")
    previous_end = F.max("last_created").over(
        call_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("reopens", F.col("first_created") - previous_end > gap)
        .withColumn("burst", F.count_if("reopens").over(call_window))
        .groupBy(CALL_KEY, "burst")
        .agg(
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.sum("n_segments").alias("n_segments"),
            (F.col("burst") > 0).alias("reopened"),
        )
        .drop("burst")
    )
