"""Tests for table operations, input schemas and the shared folder."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, UnsupportedOperationException
from pyspark.sql import functions as F

from callsight import schemas
from callsight.operators import joins
from callsight.session import session_settings
from callsight.sources.inputs import (
    SchemaMismatchError,
    read_parameters,
    read_registry,
    read_segments,
)
from callsight.sources.shared import get_shared_folder
from callsight.sources.tables import Table
from tests.support import assert_rows, get_file_mtimes

ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "name string, n int")


@pytest.fixture(params=["one folder", "orc", "partitioned"])
def table(request, workspace, rows):
    table = workspace.table("t")
    writer = rows.write.format("orc" if request.param == "orc" else "parquet")
    writer.saveAsTable(
        table.name, partitionBy="n" if request.param == "partitioned" else None
    )
    return table


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, 0], ids=["small", "large"])
def small_or_large_changes(request, spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_ensure_creates_table_and_adds_missing_columns_idempotently(workspace):
    table = workspace.table("t").ensure(schemas.INSIGHTS_WITHOUT_BILLING)
    table.ensure(schemas.INSIGHTS).ensure(schemas.INSIGHTS)
    assert table.read().columns == [
        *schemas.INSIGHTS_WITHOUT_BILLING.names,
        "billing_mentioned",
    ]


def test_append_matches_columns_by_name(spark, table):
    assert table.append(spark.sql("SELECT 5 AS N, 'c' AS name")) == 1
    assert table.append(spark.sql("SELECT 6 AS n")) == 1
    assert table.append(table.read().limit(0)) == 0
    assert_rows(table.read(), [*ROWS, ("c", 5), (None, 6)])
    with pytest.raises(ValueError, match="no column other"):
        table.append(spark.sql("SELECT 1 AS other"))


def test_replace_supports_reading_from_target_table(table):
    for expected_count in (3, 2, 1, 0):
        filtered_df = table.read().withColumn("n", F.col("n") - 1).filter("n > 0")
        assert table.replace(filtered_df) == table.read().count() == expected_count


def test_failed_write_leaves_table_unchanged(table):
    failing_col = F.when(F.col("n") == 3, F.raise_error("broken")).otherwise(
        F.col("name")
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="broken"):
            write(table.read().repartition(4).withColumn("name", failing_col))
        assert_rows(table.read(), ROWS)


@pytest.mark.usefixtures("small_or_large_changes")
@pytest.mark.parametrize("insert", [False, True])
def test_merge_updates_all_matches_and_ignores_null_keys(spark, table, insert):
    changes_df = spark.createDataFrame(
        [("a", None), ("c", 7), (None, 8)], "name string, n int"
    )
    table.merge(changes_df, ["name"], insert=insert)
    assert_rows(
        table.read(), [("a", None), ("a", None), *ROWS[2:], *[("c", 7)] * insert]
    )


@pytest.mark.usefixtures("small_or_large_changes")
def test_replace_keys_overwrites_only_given_keys(spark, table):
    table.replace_keys(
        spark.createDataFrame([("a", 7), ("c", 8)], "name string, n int"), "name"
    )
    assert_rows(table.read(), [("a", 7), ("c", 8), *ROWS[2:]])


def test_noop_merge_writes_no_files(spark, workspace, table):
    before = get_file_mtimes(workspace)
    table.merge(
        spark.sql("VALUES ('b', 3L), ('absent', 1L) AS t(name, n)"),
        ["name"],
        insert=False,
    )
    assert get_file_mtimes(workspace) == before


def test_merge_preserves_external_table_path_and_leaves_no_staging_copy(
    spark, workspace, rows, tmp_path
):
    table = workspace.table("t")
    table_dir = tmp_path / "mine"
    rows.write.saveAsTable(table.name, path=str(table_dir))
    for n in (8, 9):
        table.merge(spark.sql(f"SELECT 'a' AS name, {n} AS n"), ["name"], insert=False)
    assert_rows(spark.read.parquet(str(table_dir)), [("a", 9), ("a", 9), *ROWS[2:]])
    assert list(tmp_path.iterdir()) == [table_dir]


def test_replacement_rows_remain_readable_if_final_overwrite_fails(
    workspace, rows, monkeypatch
):
    table = workspace.table("t", starting_as=rows)
    original_overwrite = Table._overwrite

    def failing_overwrite(self, staged):
        original_overwrite(self, staged.filter(F.raise_error("disk full").isNull()))

    monkeypatch.setattr(Table, "_overwrite", failing_overwrite)
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(rows.filter("n > 1"))
    assert_rows(table.read(), ROWS[1:])


def test_large_values_exceed_broadcast_limit_despite_low_row_count(spark):
    large_values_df = spark.range(33).selectExpr(
        "id", "repeat('x', 1024 * 1024) AS text"
    )
    assert joins.fits_broadcast(large_values_df.filter("id < 31"))
    assert not joins.fits_broadcast(large_values_df)


def test_merge_issues_valid_merge_into_for_other_formats(workspace, rows):
    table = workspace.table("t")
    rows.write.format("json").saveAsTable(table.name)
    with pytest.raises(
        UnsupportedOperationException, match="does not support MERGE INTO"
    ):
        table.merge(rows.filter("n > 1"), ["name"], insert=True)


def test_append_batch_is_idempotent_on_replay(workspace, rows):
    table = workspace.table("log")
    for batch_id in (0, 1, 1):
        table.append_batch(rows, batch_id)
    assert_rows(table.read(), [(*row, batch_id) for row in ROWS for batch_id in (0, 1)])


def test_read_segments_defaults_missing_columns_and_resolves_aliases(spark):
    input_df = spark.sql(
        "SELECT 'a' AS audio_filename, 1 AS start, float(2.5) AS end, 0 AS other"
    )
    assert_rows(read_segments(spark, input_df), [("a", "PROVIDER", "", 1.0, 2.5, None)])


def test_read_registry_parses_string_timestamps(spark):
    rows = [("a", "2025-01-06 08:00:00", 7), ("b", "soon", 8)]
    input_df = spark.createDataFrame(rows, "name string, timestamp string, op_id int")
    result_df = read_registry(spark, input_df).select("file_name", "call_ts", "op_id")
    assert_rows(result_df, [("a", datetime(2025, 1, 6, 8), "7"), ("b", None, "8")])


def test_all_schema_mismatches_are_reported(spark):
    with pytest.raises(
        SchemaMismatchError, match="end_sec is missing; start_sec is string, not double"
    ):
        read_segments(
            spark, spark.sql("SELECT 'a' AS audio_filename, 'x' AS start_sec")
        )


def test_read_parameters_rejects_oversized_table(spark):
    assert len(read_parameters(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        read_parameters(spark.range(4), 3)


def session_without_checkpoints(master, settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints("yarn", {}))
