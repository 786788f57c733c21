"""DataFrame helpers for the corpus operators: inputs, row keys, joins and checkpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.operators.joins import fits_broadcast
from callsight.session import (
    SMALL_ARROW_BATCHES,
    session_settings,
    filter_unset_settings,
)
from callsight.sources.shared import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, dataset_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{dataset_dir}/{table}.parquet")


def repartition_to_cores(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are fewer input files than cores."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if 0 < len(docs.inputFiles()) < n_cores else docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    It distinguishes documents with null or duplicate ids; only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` (as ``key``) and ``text``, replacing null text with an empty string."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    Uses small Arrow batches because the JVM and the Python worker each hold several off-heap
    copies of a batch.
    """
    spark = df.sparkSession
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(
        spark, cleanup_conf | filter_unset_settings(spark, SMALL_ARROW_BATCHES)
    ):
        # Spark reads the cleanup setting when a DataFrame is created, not when it is executed.
        return checkpoint(df.select("*"))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for a join with full documents, adding a broadcast hint if it is small.

    Broadcasting avoids shuffling the document text. Otherwise the join shuffles both sides, and
    adaptive query execution can split skewed partitions.
    """
    checkpointed = settled(df)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the ``key`` column of ``keys_to_drop``."""
    key_column = get_unique_column_name(docs, "key")
    keys = with_join_hint(keys_to_drop.select(F.col("key").alias(key_column)))
    return docs.join(keys, row_key() == F.col(key_column), "left_anti")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids, sampled by hash.

    Null ids and labels are dropped. If an id has multiple labels, the highest is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
