"""Spark session creation and default configuration for callsight jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup. Caller-supplied settings take precedence.
STARTUP_SETTINGS = {
    # Streams and jobs with many saves would otherwise keep every checkpoint until they end.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every save and micro-batch reruns the same plans, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression multiplies the cost of building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Audio transfers to Python about twice as fast at this batch size as at Spark's default 64 MB.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC", **SMALL_ARROW_BATCHES}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("callsight").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(spark, SESSION_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``settings`` that have not been explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the task count for CPU-heavy work: one per shuffle partition, at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
