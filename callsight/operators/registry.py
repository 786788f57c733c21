"""Resolve each call's date and provider from a registry that may have multiple rows per call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_consistent_metadata(registry: DataFrame) -> DataFrame:
    """Return ``call_date`` and ``provider_id`` for files whose rows all match (null-safe)."""
    versions = _aggregate_versions(registry)
    return versions.filter(F.col("lowest") == F.col("highest")).select(
        "file_name", "lowest.*"
    )


def get_conflicting_metadata(registry: DataFrame) -> DataFrame:
    """Return the files with conflicting rows, with their minimum and maximum metadata versions."""
    return (
        _aggregate_versions(registry)
        .filter(F.col("lowest") != F.col("highest"))
        .select(
            "file_name",
            "n_rows",
            "lowest.*",
            F.col("highest.call_date").alias("other_call_date"),
            F.col("highest.provider_id").alias("other_provider_id"),
        )
    )


def get_latest_metadata(registry: DataFrame) -> DataFrame:
    """Return ``call_date`` and ``provider_id`` from each file's latest row. Supports streaming."""
    latest_record = F.max(F.struct("registered_at", "call_ts", "op_id")).alias("latest")
    latest_df = (
        _drop_null_file_names(registry)
        .groupBy("file_name")
        .agg(latest_record)
        .select("file_name", "latest.*")
    )
    return latest_df.select("file_name", *_metadata())


def _aggregate_versions(registry: DataFrame) -> DataFrame:
    version = F.struct(*_metadata())
    return (
        _drop_null_file_names(registry)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(version).alias("lowest"),
            F.max(version).alias("highest"),
        )
    )


def _drop_null_file_names(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("file_name").isNotNull())


def _metadata() -> list[Column]:
    return [
        F.col("call_ts").cast("date").alias("call_date"),
        F.col("op_id").alias("provider_id"),
    ]
