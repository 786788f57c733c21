"""Writing to catalog tables: create, add columns, append by name, replace and merge."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsight.operators.joins import (
    drop_noop_changes,
    fits_broadcast,
    within_broadcast_limit,
    join_lookup,
    merge_rows,
)
from callsight.sources.folders import StagingFolder
from callsight.sources.shared import checkpoint, checkpoint_with_metrics

# Plain file formats, which support neither transactions nor MERGE INTO.
FILE_FORMATS = ("parquet", "orc")


class _Storage(NamedTuple):
    format: str
    location: str
    is_one_folder: bool


@dataclass(frozen=True)
class Table:
    """A catalog table, addressed as ``table``, ``schema.table`` or ``catalog.schema.table``.

    Writes match columns by name, fill missing columns with null and create the table if needed,
    in the session's default format. Non-transactional tables support one writer at a time.
    ``stored_as`` maps the logical column names used in reads and writes to their physical names.
    """

    spark: SparkSession
    name: str
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def sibling(self, suffix: str) -> "Table":
        """Return the table ``<name>_<suffix>`` in the same schema."""
        quote = "`" if self.name.endswith("`") else ""
        return Table(self.spark, f"{self.name.removesuffix('`')}_{suffix}{quote}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def location(self) -> str:
        return self._storage().location.rstrip("/")

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions and streams."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        renames = {physical: logical for logical, physical in self.stored_as.items()}
        return df.withColumnsRenamed(renames) if renames else df

    def ensure(self, schema: StructType) -> "Table":
        """Create the table, or add any columns of ``schema`` that are missing from it."""
        existing = {column.lower() for column in self._schema_or_create(schema).names}
        missing = [
            c
            for c in schema
            if self.stored_as.get(c.name, c.name).lower() not in existing
        ]
        if missing:
            self._alter(f"ADD COLUMNS ({StructType(missing).toNullable().toDDL()})")
        return self

    def append(self, df: DataFrame) -> int:
        """Append ``df`` in a single job commit and return the number of rows written."""
        observed_df, observation = _observe_row_count(self._aligned(df))
        observed_df.write.insertInto(self.name)
        return observation.get["rows"]

    def ensure_batched(
        self, schema: StructType, by: str | None = None, folder: str | None = None
    ) -> None:
        """Create the table for ``append_batch`` if missing; it is external if ``folder`` is set."""
        partition_cols = f"{by}, batch_id" if by else "batch_id"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}, "
            f"batch_id BIGINT) USING parquet PARTITIONED BY ({partition_cols})"
            + (" LOCATION :folder" if folder else ""),
            {"name": self.name, "folder": folder or ""},
        )

    def append_batch(self, df: DataFrame, batch_id: int, by: str | None = None) -> None:
        """Idempotently append a micro-batch as the partition ``batch_id``.

        Files become visible only once fully written, so a batch replayed after a failure is stored
        exactly once. The table must be used with a single stream checkpoint. ``by`` names an
        additional partition column, which must hold low-cardinality, non-null integers.
        """
        self.ensure_batched(df.schema, by)
        batch_path = f"{self.location()}/{batch_id}.{uuid.uuid4().hex}"
        locations = {f"batch_id = {batch_id:d}": batch_path}
        if by:
            observation = Observation()
            df.observe(observation, F.collect_set(by).alias(by)).write.parquet(
                batch_path, partitionBy=by
            )
            locations = {
                f"{by} = {value:d}, batch_id = {batch_id:d}": f"{batch_path}/{by}={value}"
                for value in observation.get[by]
            }
        else:
            df.write.parquet(batch_path)
        if locations:
            clauses = [
                f"PARTITION ({spec}) LOCATION :folder{i}"
                for i, spec in enumerate(locations)
            ]
            params = {f"folder{i}": path for i, path in enumerate(locations.values())}
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}", **params)

    def drop_batches(self) -> None:
        """Drop all micro-batch partitions from the catalog. An external table's files are kept."""
        partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        batch_ids = {int(row.partition.rpartition("=")[2]) for row in partitions}
        if batch_ids:
            self._alter(
                "DROP "
                + ", ".join(f"PARTITION (batch_id = {n})" for n in sorted(batch_ids))
            )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may derive from it, and return the row count.

        ``df`` is fully materialized first, so a failure in computing it leaves the table unchanged.
        The table is then overwritten in place, leaving no old data behind. Plain file formats
        cannot be overwritten atomically: if the final copy fails, an unpartitioned table is
        pointed at the complete data in the staging folder rather than left empty.
        """
        if not self.exists():
            return self.append(df)
        observed_df, observation = _observe_row_count(self._aligned(df))
        storage = self._storage()
        if storage.format in FILE_FORMATS and storage.is_one_folder:
            self._overwrite_from_staging(observed_df, storage)
        else:
            self._overwrite(checkpoint(observed_df))
        return observation.get["rows"]

    def replace_keys(self, df: DataFrame, key: str) -> None:
        """Delete all rows whose ``key`` appears in ``df`` and insert ``df``, in a single commit."""
        keys_df = df.select(key).distinct()
        lookup_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
        unmatched_df = join_lookup(self.read(), lookup_df, [key], "left_anti")
        self.replace(unmatched_df.unionByName(df, allowMissingColumns=True))

    def merge(self, changes: DataFrame, keys: Sequence[str], *, insert: bool) -> None:
        """Update non-key columns of matching rows from ``changes``, which has one row per key.

        With ``insert``, unmatched changes are inserted (upsert). No-op changes are dropped first,
        and the write is skipped if no changes remain. Transactional formats use ``MERGE INTO``,
        which touches only the affected files; non-transactional tables are rewritten in full.
        """
        target_df = self.ensure(changes.schema).read()
        cast_changes = changes.to(target_df.select(changes.columns).schema)
        effective_changes = drop_noop_changes(
            target_df, cast_changes, keys, insert=insert
        )
        changes, (n_changes, can_broadcast) = checkpoint_with_metrics(
            effective_changes, F.count("*"), within_broadcast_limit(effective_changes)
        )
        if not n_changes:
            return
        if self._storage().format in (*FILE_FORMATS, "hive"):
            self.replace(
                merge_rows(
                    target_df, changes, keys, insert=insert, broadcast=can_broadcast
                )
            )
            return
        values = {column: F.col(f"changes.{column}") for column in changes.columns}
        condition = reduce(
            and_, [F.col(f"{self.name}.{key}") == values[key] for key in keys]
        )
        updates = {
            column: value for column, value in values.items() if column not in keys
        }
        writer = changes.alias("changes").mergeInto(self.name, condition)
        writer = writer.whenMatched().update(updates)
        (writer.whenNotMatched().insert(values) if insert else writer).merge()

    def _overwrite_from_staging(self, df: DataFrame, storage: _Storage) -> None:
        staging = StagingFolder(self.spark, storage.location)
        try:
            df.write.format(storage.format).save(staging.uri)
        except Exception:
            staging.discard()
            raise
        try:
            self._overwrite(
                self.spark.read.load(staging.uri, storage.format, df.schema)
            )
        except Exception:
            self._alter("SET LOCATION :folder", folder=staging.uri)
            raise
        staging.discard()

    def _overwrite(self, df: DataFrame) -> None:
        df.write.option("partitionOverwriteMode", "static").insertInto(
            self.name, overwrite=True
        )

    def _schema_or_create(self, schema: StructType) -> StructType:
        if self.exists():
            return self.spark.table(self.name).schema
        return self.spark.catalog.createTable(
            self.name, schema=schema.toNullable()
        ).schema

    def _aligned(self, df: DataFrame) -> DataFrame:
        df = df.withColumnsRenamed(dict(self.stored_as)) if self.stored_as else df
        schema = self._schema_or_create(df.schema)
        input_cols = {column.lower() for column in df.columns}
        unknown_cols = input_cols - {column.lower() for column in schema.names}
        if unknown_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        return df.to(schema)

    def _alter(self, clause: str, **params: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": self.name, **params}
        )

    def _storage(self) -> _Storage:
        description = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        metadata = {row.col_name: row.data_type for row in description.collect()}
        is_one_folder = not {"# Partition Information", "Num Buckets"} & metadata.keys()
        return _Storage(
            metadata.get("Provider", "").lower(),
            metadata.get("Location", ""),
            is_one_folder,
        )


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
