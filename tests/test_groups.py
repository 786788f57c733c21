"""Tests for ordered group operations, global indexing and connected components vs. plain Python."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from callsight.operators import joins
from callsight.operators.files import FileSet
from callsight.operators.groups import (
    ChunkedGroupOps,
    SingleTaskGroupOps,
    split_by_group_size,
    with_global_index,
    repeat_rows,
)
from callsight.reports.wording import topic_variant_groups
from callsight.session import session_settings
from tests.support import assert_rows

ORDER = ["time", "line"]
TIMES = [None, *range(30)]
_rng = random.Random(1)
ROWS = [
    (_rng.choice(["a", "b", None]), _rng.choice(TIMES), "x" * _rng.randrange(4))
    for _ in range(600)
] + [("alone", 1, "")]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "call string, time int, line string")


@pytest.fixture(params=[SingleTaskGroupOps, ChunkedGroupOps])
def groups(request):
    return request.param("call")


def get_sorted_groups():
    sorted_rows = sorted(
        ROWS, key=lambda row: (str(row[0]), row[1] is not None, row[1], row[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_running_total(rows, groups):
    expected = []
    for group in get_sorted_groups():
        totals = list(accumulate((len(row[2]) for row in group), initial=0))
        expected += [
            (*row, prev_total, totals[-1]) for row, prev_total in zip(group, totals)
        ]
    assert_rows(groups.running_total(rows, ORDER, F.length("line")), expected)


def test_previous(rows, groups):
    expected = [
        (*row, prev_time)
        for group in get_sorted_groups()
        for row, prev_time in zip(group, [None, *[time for _, time, _ in group]])
    ]
    assert_rows(groups.previous(rows, ORDER, F.col("time")), expected)


def test_join_lines(spark, rows, groups):
    null_lines_df = spark.createDataFrame(
        [("mute", 1, None), ("a", 99, None)], rows.schema
    )
    expected = [
        (g[0][0], "\n".join(row[2] for row in g), len(g)) for g in get_sorted_groups()
    ]
    sum_exprs = {"n": F.col("line").isNotNull().cast("long")}
    assert_rows(
        groups.join_lines(rows.union(null_lines_df), ORDER, sum_exprs),
        [*expected, ("mute", "", 0)],
    )


@pytest.mark.parametrize("max_listed_keys", [100, 0])
@pytest.mark.parametrize("large", [["a"], [None], ["a", None]], ids=str)
def test_split_by_group_size_assigns_each_row_once(
    spark, monkeypatch, large, max_listed_keys
):
    monkeypatch.setattr("callsight.operators.groups.MAX_LISTED_KEYS", max_listed_keys)
    calls = [(call,) for call in ["a", "b", None] * 2 + large]
    df = spark.createDataFrame(calls, "call string")
    small_groups_df, large_groups_df = split_by_group_size(df, "call", F.count("*"), 2)
    assert_rows(small_groups_df, [row for row in calls if row[0] not in large])
    assert_rows(large_groups_df, [row for row in calls if row[0] in large])


@pytest.mark.parametrize("n", [0, 1, 500])
def test_with_global_index(spark, n):
    names_df = spark.range(n).select(F.col("id").cast("string").alias("name"))
    expected = [
        (name, position) for position, name in enumerate(sorted(map(str, range(n))))
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(with_global_index(names_df, ["name"], "position"), expected)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copies_df = repeat_rows(spark.sql("SELECT 'a' AS name, 200001L AS n"), "n")
    agg_exprs = [
        "count(*)",
        "count(DISTINCT copy_index)",
        "max(copy_index)",
        "count(DISTINCT task)",
    ]
    with_partition_id_df = copies_df.withColumn("task", F.spark_partition_id())
    n_rows, n_distinct, max_index, n_partitions = with_partition_id_df.selectExpr(
        *agg_exprs
    ).first()
    assert n_rows == n_distinct == max_index + 1 == 200001
    assert n_partitions > 4


@pytest.mark.parametrize(
    "max_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_large_file_set_selects_exactly_matching_rows(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(200_000).withColumn("name", F.md5(F.col("id").cast("string")))
    file_set = FileSet(df.filter("id < 50000").select("name"))
    assert_rows(
        file_set.select(df, "name").agg(F.count("*"), F.max("id")), [(50_000, 49_999)]
    )


def test_topic_variants_are_grouped_transitively(spark):
    edit_chain = ["a" * length for length in range(1, 41)]
    other_topics = ["naïve", "naive", "naive", "x\U0001f642y", "xy", "yx"]
    topics_df = spark.createDataFrame(
        [*edit_chain, edit_chain[20], *other_topics, None], "string"
    ).toDF("topic")
    assert_rows(
        topic_variant_groups(topics_df).drop("n_calls"),
        [(topic, edit_chain[20], 41) for topic in edit_chain]
        + [("naïve", "naive", 3), ("naive", "naive", 3)]
        + [("x\U0001f642y", "xy", 2), ("xy", "xy", 2), ("yx", "yx", 1)],
    )
