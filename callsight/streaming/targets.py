"""Merge-on-read streaming targets, whose write cost scales with the changes, not the table size.

Each micro-batch is appended as a partition of ``<table>_changes``, leaving the base table as is.
The ``<table>_current`` view applies the latest change per key to the base table, and ``compact``
is run periodically to materialize that view into the table.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from callsight.sources.tables import Table

BATCH_ID_COLUMN = "batch_id"


class ChangeType(Enum):
    """How a change is applied to existing rows with the same key."""

    UPDATE = "sets its columns in them"
    UPSERT = "sets its columns in them, or becomes a row if there is none"
    REPLACE = "takes their place, together with its batch's other rows of that key"


class StreamTarget:
    """The table ``name``, keyed by the non-null column ``key``, for a single stream checkpoint."""

    def __init__(
        self, spark: SparkSession, name: str, key: str, change_type: ChangeType
    ):
        self._table = Table(spark, name)
        self._key = key
        self._effect = change_type
        self._changes = self._table.sibling("changes")
        self._has_view = False

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's changes, unless an earlier attempt already wrote them."""
        if not self._has_view:
            changes_path = f"{self._table.ensure(changes.schema).location()}_changes"
            self._changes.ensure_batched(changes.schema, folder=changes_path)
            view = _identifier(self._table.sibling("current"))
            query = self._applied(
                self._table.read().columns, [*changes.columns, BATCH_ID_COLUMN]
            )
            self._table.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
            self._has_view = True
        self._changes.append_batch(changes, batch_id)

    def _applied(self, columns: Sequence[str], changed_columns: Sequence[str]) -> str:
        """Build the view query that applies the latest changes ``n`` to the base table ``s``."""

        def build_select_list(changed_fmt: str, default_fmt: str) -> str:
            formats = [
                changed_fmt if column.lower() in changed_columns else default_fmt
                for column in columns
            ]
            quoted = [f"`{column.replace('`', '``')}`" for column in columns]
            return ", ".join(
                f"{fmt.format(name)} AS {name}" for fmt, name in zip(formats, quoted)
            )

        key = self._key
        base_table = f"{_identifier(self._table)} s"
        latest_changes = f"""(
            SELECT * FROM (
                SELECT *, rank() OVER (PARTITION BY {key} ORDER BY {BATCH_ID_COLUMN} DESC) AS _age
                FROM {_identifier(self._changes)}
            ) WHERE _age = 1) n"""
        # Null-safe equality lets adaptive execution split a hot key; see ``joins.join_lookup``.
        join_clause = f"JOIN {latest_changes} ON s.{key} <=> n.{key}"
        select_list = build_select_list("IF(n._age = 1, n.{0}, s.{0})", "s.{0}")
        updated_rows_sql = f"SELECT {select_list} FROM {base_table} LEFT {join_clause}"
        new_rows_sql = (
            f"SELECT {build_select_list('n.{0}', 'NULL')} FROM {latest_changes}"
        )
        return {
            ChangeType.UPDATE: updated_rows_sql,
            ChangeType.UPSERT: f"{updated_rows_sql} UNION ALL {new_rows_sql} ANTI JOIN"
            f" (SELECT DISTINCT {key} FROM {base_table}) known ON known.{key} = n.{key}",
            ChangeType.REPLACE: f"SELECT s.* FROM {base_table} ANTI {join_clause} UNION ALL {new_rows_sql}",
        }[self._effect]


def current(spark: SparkSession, name: str) -> DataFrame:
    """Read the table ``name`` with all streamed changes applied."""
    table = Table(spark, name)
    view = table.sibling("current")
    if not view.exists():
        return table.read()
    for source_table in (table, table.sibling("changes")):
        spark.catalog.refreshTable(source_table.name)
    return spark.table(view.name)


def compact(spark: SparkSession, name: str) -> int:
    """Merge a stopped stream's changes into the table ``name`` and return the resulting row count.

    Applying changes is idempotent, so an interrupted compaction is safe to retry. Compacted batches
    are dropped from the catalog, but their directories are not deleted.
    """
    table = Table(spark, name)
    changes = table.sibling("changes")
    if not table.sibling("current").exists() or changes.read().isEmpty():
        return table.read().count()
    n_rows = table.replace(current(spark, name))
    changes.drop_batches()
    return n_rows


def _identifier(table: Table) -> str:
    """Build an ``IDENTIFIER`` clause from a string literal, as view SQL cannot take parameters."""
    escaped = table.name.replace("\\", "\\\\").replace("'", "\\'")
    return f"IDENTIFIER('{escaped}')"
