"""The folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``, as a URI.

    A single-machine session without that setting gets a temporary folder. A cluster must name
    one, because a folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="callsight-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with the aggregate ``metrics`` computed in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"total_{i}") for i, metric in enumerate(metrics)]
    checkpointed_df = checkpoint(df.observe(observation, *aliased_metrics))
    values = observation.get
    return checkpointed_df, [values[f"total_{i}"] for i in range(len(metrics))]


def compact_and_checkpoint(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance the small result of a large scan into a few files and checkpoint it.

    Rows with the same ``partition_cols`` values are colocated, unless they exceed one partition.
    """
    return checkpoint(df.hint("rebalance", *partition_cols))
