"""Skew-aware ordered operations on groups, a few of which may be too large for one task.

Unconfigured recorders store every call under the same default file name, so a single "call" can
account for much of a table. ``apply_per_group`` detects these hot keys and runs the same
transformation twice: with plain window functions for regular groups, and with range partitioning
for hot groups, whose chunks are processed in parallel and combined using one summary row each.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsight.operators.joins import join_lookup
from callsight.session import task_count
from callsight.sources.shared import checkpoint

# Session config for the row count above which a key is treated as hot.
HOT_KEY_ROWS_SETTING = "spark.callsight.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum number of large groups selected with an IN filter. Above this, a join is used.
MAX_LISTED_KEYS = 100

_COPIES_PER_CHUNK = 10_000


class GroupOps(Protocol):
    """Ordered operations on rows grouped by one key. ``order_by`` is ascending, nulls first."""

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group key where safe, so that later steps share one shuffle."""

    def running_total(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        """Add the sum of ``value`` over preceding rows (``before``) and the group (``total``)."""

    def previous(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        """Add ``previous``: the preceding row's ``value``, or null for a group's first row."""

    def join_lines(
        self, df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate each group: join non-null ``line`` values into ``lines`` and total ``sums``."""


def apply_per_group(
    df: DataFrame, key: str, transform: Callable[[DataFrame, GroupOps], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to regular and hot keys separately, and union the results.

    ``transform`` must process each value of ``key`` independently.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    regular, skewed = split_by_group_size(df, key, F.count("*"), threshold)
    result = transform(regular, SingleTaskGroupOps(key))
    return (
        result
        if skewed is None
        else result.unionByName(transform(skewed, ChunkedGroupOps(key)))
    )


def split_by_group_size(
    df: DataFrame, key: str, size: Column, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups whose aggregate ``size`` is at most ``threshold``, and the rest.

    The second result is None if no group exceeds the threshold. Only one partial aggregate per
    group and task is shuffled.
    """
    large_keys = (
        df.groupBy(key)
        .agg((size > threshold).alias("is_large"))
        .filter("is_large")
        .select(key)
    )
    key_values = [
        value
        for (value,) in large_keys.orderBy(key).limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if not key_values:
        return df, None
    if len(key_values) > MAX_LISTED_KEYS:
        large_keys = checkpoint(large_keys)
        return (
            join_lookup(df, large_keys, [key], "left_anti", nulls_match=True),
            join_lookup(df, large_keys, [key], "left_semi", nulls_match=True),
        )
    is_large = F.isnotnull(key) & F.col(key).isin(
        [value for value in key_values if value is not None]
    )
    if None in key_values:
        is_large |= F.isnull(key)
    return df.filter(~is_large), df.filter(is_large)


@dataclass(frozen=True)
class SingleTaskGroupOps:
    """``GroupOps`` implementation for groups that each fit in a single task."""

    key: str

    def gather(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.key)

    def running_total(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum(value)
        return df.withColumns(
            {
                "before": total.over(running_window) - value,
                "total": total.over(full_window),
            }
        )

    def previous(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*order_by)
        return df.withColumn("previous", F.lag(value).over(window))

    def join_lines(
        self, df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
    ) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in sums]
        lines = concat_ordered(F.col("line"), order_by).alias("lines")
        return (
            self.gather(df.withColumns(dict(sums)))
            .groupBy(self.key)
            .agg(lines, *totals)
        )


@dataclass(frozen=True)
class ChunkedGroupOps:
    """``GroupOps`` implementation that range-partitions groups of any size into task-sized chunks.

    The state carried over from preceding chunks is computed from per-chunk aggregates and prepended
    to each chunk as a carry row. A regular window over the chunk then produces the result.
    """

    key: str

    def gather(self, df: DataFrame) -> DataFrame:
        return df

    def running_total(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        chunks = checkpoint(self._in_pieces(df, order_by)).withColumn("_value", value)
        chunk_sums = chunks.groupBy(self.key, "_piece").agg(
            F.sum("_value").alias("_value")
        )
        offsets = SingleTaskGroupOps(self.key).running_total(
            chunk_sums, ["_piece"], F.col("_value")
        )
        carry_rows = offsets.select(
            self.key, "_piece", F.col("before").alias("_value"), "total"
        )
        running_window = self._within_piece(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            "before": F.sum("_value").over(running_window) - F.col("_value"),
            "total": F.first("total").over(running_window),
        }
        return _apply_window_with_carry(chunks, carry_rows, totals).select(
            *df.columns, *totals
        )

    def previous(
        self, df: DataFrame, order_by: Sequence[str], value: Column
    ) -> DataFrame:
        chunks = checkpoint(self._in_pieces(df, order_by)).withColumn("_value", value)
        last_value = F.max_by("_value", F.struct(*order_by, "_row")).alias("_value")
        last_per_chunk = chunks.groupBy(self.key, "_piece").agg(last_value)
        lagged = SingleTaskGroupOps(self.key).previous(
            last_per_chunk, ["_piece"], F.col("_value")
        )
        carry_rows = lagged.select(
            self.key, "_piece", F.col("previous").alias("_value")
        )
        lag_columns = {"previous": F.lag("_value").over(self._within_piece(order_by))}
        return _apply_window_with_carry(chunks, carry_rows, lag_columns).select(
            *df.columns, *lag_columns
        )

    def join_lines(
        self, df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
    ) -> DataFrame:
        """Sort and concatenate chunks in parallel, leaving only the final merge to one task."""
        required_columns = dict.fromkeys([self.key, *order_by, "line", *sums])
        chunks = self._in_pieces(
            df.withColumns(dict(sums)).select(*required_columns), order_by
        )
        chunk_results = chunks.groupBy(self.key, "_piece").agg(
            F.when(F.count("line") > 0, concat_ordered(F.col("line"), order_by)).alias(
                "line"
            ),
            *[F.sum(name).alias(name) for name in sums],
        )
        totals = {name: F.col(name) for name in sums}
        return SingleTaskGroupOps(self.key).join_lines(
            chunk_results, ["_piece"], totals
        )

    def _in_pieces(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add a chunk ID ``_piece`` that increases with ``order_by``, and a tiebreaker ``_row``.

        The row ID spreads even large numbers of identical rows across chunks. Rows are sorted
        before it is assigned, so it is deterministic across task retries. Spark resamples range
        boundaries for every plan, so checkpoint the result if it is read more than once.
        """
        presorted = df.sortWithinPartitions(*dict.fromkeys([*order_by, *df.columns]))
        with_row_id = presorted.withColumn("_row", F.monotonically_increasing_id())
        n_tasks = task_count(df.sparkSession)
        partitioned = with_row_id.repartitionByRange(
            n_tasks, self.key, *order_by, "_row"
        )
        return partitioned.withColumn("_piece", F.spark_partition_id())

    def _within_piece(self, order_by: Sequence[str]) -> WindowSpec:
        """Return a per-chunk window. The carry row sorts first, as its sort keys are all null."""
        return Window.partitionBy("_piece", self.key).orderBy(*order_by, "_row")


def _apply_window_with_carry(
    chunks: DataFrame, carry_rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Compute window ``columns`` over each chunk and its carry row, then drop the carry rows."""
    combined = chunks.unionByName(carry_rows, allowMissingColumns=True)
    return combined.withColumns(dict(columns)).filter(F.isnotnull("_row"))


def concat_ordered(line: Column, order_by: Sequence[str]) -> Column:
    """Concatenate a bounded group's non-null lines in order, separated by newlines."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*order_by, line.alias("_line")))
    )
    return F.array_join(sorted_lines["_line"], "\n")


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based row index sorted by ``order_by``, without a single-partition shuffle."""
    single_group = df.withColumn("_all", F.lit(0))
    indexed = ChunkedGroupOps("_all").running_total(single_group, order_by, F.lit(1))
    return indexed.select(*df.columns, F.col("before").alias(index_column))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with a one-based ``rank``.

    Spark applies the limit in each map task before the shuffle, so a hot key shuffles at most
    ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per group by ``order_by``, with all columns unchanged."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, adding a zero-based ``copy_index``.

    Counts must be positive. Copies are generated in chunks distributed across the cluster.
    """
    last_index = F.col(count_column) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("_chunk", F.explode(chunk_starts))
    repartitioned = chunks.repartition(task_count(df.sparkSession), *chunks.columns)
    indices = F.sequence(
        "_chunk", F.least(F.col("_chunk") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return repartitioned.withColumn("copy_index", F.explode(indices)).drop(
        "_chunk", count_column
    )
