"""Skew-tolerant many-to-one joins and the operators built on them."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has at most one row per join key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle. A side that was just aggregated by the join key does not: it
    reuses the aggregation's partitioning. Null-safe equality hashes on different expressions, which
    forces a separate shuffle of the lookup side and lets Spark split the hot key.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(
            reduce(and_, [F.col(key).isNotNull() for key in keys])
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, key: str, other_df: DataFrame, other_key: str = ""
) -> DataFrame:
    """Return the rows whose ``key`` has a match in ``other_df``. Null keys never match."""
    return join_lookup(
        df, _distinct_keys(other_df, other_key or key, key), [key], "left_semi"
    )


def anti_join(
    df: DataFrame, key: str, other_df: DataFrame, other_key: str = ""
) -> DataFrame:
    """Return the rows whose ``key`` is null or has no match in ``other_df``."""
    return join_lookup(
        df, _distinct_keys(other_df, other_key or key, key), [key], "left_anti"
    )


def _distinct_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(F.col(key).alias(name)).distinct()


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast.

    Spark estimates a checkpoint's size from its inputs, so it would otherwise shuffle an entire
    table to join it with just a few rows.
    """
    return df.agg(within_broadcast_limit(df)).first()[0]


def within_broadcast_limit(df: DataFrame) -> Column:
    """Return the ``fits_broadcast`` aggregate expression, for use in an existing scan of ``df``."""
    row_string = F.struct(*[df[index] for index in range(len(df.columns))]).cast(
        "string"
    )
    row_bytes = F.octet_length(row_string) + 8 * (len(df.columns) + 1)
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= MAX_BROADCAST_BYTES


def drop_noop_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], *, insert: bool
) -> DataFrame:
    """Return only the ``changes`` for which ``merge_rows`` would modify a value or insert a row."""
    values = F.struct(*changes.drop(*keys).columns)
    target_bounds = target.groupBy(*keys).agg(
        F.min(values).alias("_low"), F.max(values).alias("_high")
    )
    is_unchanged = values.eqNullSafe(F.col("_low")) & values.eqNullSafe(F.col("_high"))
    valid_changes = changes.dropna(subset=list(keys))
    joined_df = valid_changes.join(
        target_bounds, list(keys), "left" if insert else "inner"
    )
    return joined_df.filter(~is_unchanged).select(changes.columns)


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    insert: bool,
    broadcast: bool = False,
) -> DataFrame:
    """Merge ``changes``, which must have one row per key, into ``target`` and return the result.

    Matched rows are updated with the non-key columns of ``changes``, including nulls. With
    ``insert``, this is an upsert; the inserts are computed separately because Spark cannot split
    the hot key of a full outer join. Changes with a null key are ignored. Set ``broadcast`` only
    if ``fits_broadcast`` is true for ``changes``.
    """
    aliases = {
        column: f"_new_{column}" for column in changes.columns if column not in keys
    }
    source_df = changes.withColumnsRenamed(aliases).withColumn("_changed", F.lit(True))
    update_exprs = {
        column: F.when(F.col("_changed"), F.col(alias)).otherwise(F.col(column))
        for column, alias in aliases.items()
    }
    joined_df = join_lookup(
        target, F.broadcast(source_df) if broadcast else source_df, keys
    )
    updated_df = joined_df.withColumns(update_exprs).select(target.columns)
    if not insert:
        return updated_df
    existing_keys = target.select(*keys).distinct()
    unmatched_df = changes.dropna(subset=list(keys)).join(
        existing_keys, list(keys), "left_anti"
    )
    return updated_df.unionByName(unmatched_df, allowMissingColumns=True)
