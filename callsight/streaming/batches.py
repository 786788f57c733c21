"""Shared streaming utilities: trigger configuration, deduplication and micro-batch history.

Rows may arrive weeks late and must not be dropped, so no job uses a watermark. Every job writes
idempotently through ``foreachBatch``, which makes it safe to replay a batch after a failure.

Jobs open their targets in the caller's session rather than the micro-batch's. A stateful stream
disables adaptive query execution in its own session, and a merge needs it to split a hot key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.operators.files import FileSet
from callsight.session import session_settings, filter_unset_settings
from callsight.sources.tables import Table

# State is never evicted without a watermark, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval, such as ``"1 minute"``.

    Without an ``interval``, the stream processes all available input and then stops. A stateful
    job uses ``state_partitions`` state stores, by default one per shuffle partition. Each store
    adds overhead to every batch, and their number is fixed when the stream first starts.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its id.

        Use the ``update`` output ``mode`` for stateful queries.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        use_state_partitions = mode == "update" and self.state_partitions
        overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if use_state_partitions
            else {}
        )
        with session_settings(
            spark, filter_unset_settings(spark, _ROCKSDB_STATE_SETTINGS) | overrides
        ):
            return writer.trigger(**trigger).foreachBatch(write_batch).start()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated
    locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def log_batch_and_read_history(
    batch_df: DataFrame,
    batch_id: int,
    log_table: str,
    call_key: str,
    partition_expr: Column,
    radius: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Append a micro-batch to ``log_table`` and return the batch and its related history.

    The log is partitioned by ``partition_expr``, a small integer stored in the ``shelf`` column.
    The history is every row logged so far that shares a ``call_key`` with the batch and whose
    partition is within ``radius`` of one in the batch. Other partitions are pruned, and files are
    sorted by call so that the scan can skip the pages of other calls. A table suits this history
    better than the state store, which would hold all rows of a hot call as a single value.
    """
    table = Table(batch_df.sparkSession, log_table)
    partitioned_df = batch_df.withColumn("shelf", partition_expr).hint(
        "rebalance", "shelf"
    )
    table.append_batch(
        partitioned_df.sortWithinPartitions("shelf", call_key), batch_id, by="shelf"
    )
    log_df = table.read()
    new_df = log_df.filter(F.col("batch_id") == batch_id)
    partitions = [row.shelf for row in new_df.select("shelf").distinct().collect()]
    in_range = F.col("shelf").isin(
        {p + offset for p in partitions for offset in range(-radius, radius + 1)}
    )
    history_df = FileSet(new_df.select(call_key)).select(
        log_df.filter(in_range), call_key
    )
    return new_df.drop("shelf", "batch_id"), history_df.drop("shelf", "batch_id")
