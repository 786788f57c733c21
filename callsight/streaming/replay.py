"""Replay a stored table through a streaming job in its original arrival order.

Use this to backfill a stream, or to test it on historical data before it goes live.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DELIVERIES = 3

# Spark decodes thousands of Parquet rows at once, but never more than a row group. Recordings
# compress so well that a default-sized row group could exhaust an executor's memory.
RECORDINGS_PER_ROW_GROUP = 32


def simulate_stream(
    df: DataFrame,
    arrival_col: str,
    landing_dir: str,
    n_batches: int = DELIVERIES,
    rows_per_group: int | None = None,
) -> Iterator[DataFrame]:
    """Write ``df`` to ``landing_dir`` in equal batches, yielding a stream over it after each.

    Batches are ordered by the timestamp in ``arrival_col``. Null timestamps go in the first batch.
    """
    arrival_time = F.col(arrival_col)
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    (cutoffs,) = df.agg(
        F.percentile_approx(arrival_time, quantiles, 100).cast("array<string>")
    ).first()
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    is_pending = F.lit(True)
    for cutoff in [*(cutoffs or [None] * n_batches)[:-1], None]:
        after_cutoff = (
            F.lit(False)
            if cutoff is None
            else arrival_time.isNotNull() & (arrival_time > cutoff)
        )
        df.filter(is_pending & ~after_cutoff).write.options(**options).parquet(
            landing_dir, "append"
        )
        is_pending = after_cutoff
        yield df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)


def replay(
    start_query: Callable[..., StreamingQuery], *sources: Iterator[DataFrame]
) -> None:
    """Restart the query after each batch from ``sources`` and wait for it to finish."""
    for streams in zip(*sources, strict=True):
        start_query(*streams).awaitTermination()
