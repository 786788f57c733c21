"""Test helpers for comparing results and building small inputs."""

import math
import os
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema


def create_duckdb_connection(dataset_dir):
    """Return a DuckDB connection with a view for each Parquet table in the dataset directory."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def read_table_rows(dataset_dir, table_name):
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples of leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_file_mtimes(workspace):
    """Map each table file in the workspace to its modification time."""
    files = Path(urlparse(workspace.path("tables")).path).rglob("*")
    return {path: path.stat().st_mtime_ns for path in files if path.is_file()}


def assert_rows(actual, expected):
    """Assert a DataFrame or rows match the expected tuples in any order (float tolerance 1e-9)."""
    rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for one, other in zip(actual_rows, expected_rows):
        assert _values_match(one, other), f"found {one!r:.600}, expected {other!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other


def _sort_key(row):
    """Return a key that sorts by rounded floats first, so that trailing digits only break ties."""
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row
    ]
    return rounded, list(map(str, row))


def crash_on_first_attempt(model):
    """Wrap ``model`` so that calling it kills the Python worker on each task's first attempt."""

    def flaky_model(model_input):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return model(model_input)

    return flaky_model
