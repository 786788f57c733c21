"""Reports that prioritize calls for follow-up. Each takes the output of ``call_overview``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.values import week_start
from callsight.operators.groups import GroupOps, apply_per_group, top_per_group
from callsight.operators.registry import get_consistent_metadata
from callsight.sources.shared import checkpoint

WORKLOAD_PERCENTS = list(range(10, 101, 10))


def worklist(overview: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the calls with any distress or an unresolved issue, with their date and provider."""
    calls = overview.filter(F.col("priority") > 0)
    return calls.join(get_consistent_metadata(registry), "file_name", "left")


def top_priority_calls(overview: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-priority calls with a 1-based ``follow_up_rank``."""
    columns = ["file_name", "distress", "resolved", "priority"]
    top_calls = (
        overview.select(_priority_sort_key(), *columns)
        .orderBy("urgency", "file_name")
        .limit(k)
    )
    sorted_calls = top_calls.agg(
        F.sort_array(F.collect_list(F.struct("urgency", *columns))).alias("calls")
    )
    ranked = sorted_calls.select(F.posexplode("calls").alias("position", "call"))
    rank = (F.col("position") + 1).alias("follow_up_rank")
    return ranked.select(rank, "call.*").drop("urgency")


def provider_queues(overview: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Return each provider's ``k`` most urgent calls per week. Unassigned calls get their own queue."""
    calls = worklist(overview, registry).withColumn(
        "week_start", week_start(F.col("call_date"))
    )
    group_keys = ["provider_id", "week_start"]
    return top_per_group(
        calls, group_keys, [_priority_sort_key(), F.col("file_name")], k
    ).select(
        *group_keys, F.col("rank").alias("queue_rank"), "file_name", "priority", "topic"
    )


def ranking_accuracy(overview: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate the audio, text and combined rankings against the reviews' follow-up labels.

    For each ``ranking``, the top ``workload_pct`` percent of reviewed calls with both results are
    flagged. ``auc`` is the probability that a call needing follow-up outscores one that does not,
    with ties counting half. It is computed from mean ranks to avoid pairwise comparisons.
    """
    scores = {
        "audio": F.zeroifnull("distress"),
        "text": F.col("resolved").eqNullSafe(False).cast("double"),
        "combined": F.col("priority"),
    }
    rankings = F.explode(
        F.map_from_arrays(F.lit(list(scores)), F.array(*scores.values()))
    )
    reviewed = overview.filter("has_audio AND has_text").join(reviews, "file_name")
    needs_follow_up = F.col("needed_follow_up")
    calls = reviewed.filter(needs_follow_up.isNotNull()).select(
        "file_name", needs_follow_up, rankings.alias("ranking", "priority")
    )

    def rank_calls(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.running_total(df, ["urgency", "file_name"], F.lit(1))

    scored = checkpoint(calls.select("*", _priority_sort_key()))
    ranked = checkpoint(apply_per_group(scored, "ranking", rank_calls))
    is_flagged = 100 * F.col("before") < F.col("total") * F.col("workload_pct")
    n_flagged = F.count_if(is_flagged)
    n_true_positives = F.count_if(is_flagged & needs_follow_up)
    workload_metrics = (
        ranked.withColumn("workload_pct", F.explode(F.lit(WORKLOAD_PERCENTS)))
        .groupBy("ranking", "workload_pct")
        .agg(
            n_flagged.alias("n_flagged"),
            n_true_positives.alias("n_found"),
            (n_true_positives / n_flagged).alias("flag_precision"),
            F.try_divide(n_true_positives, F.count_if(needs_follow_up)).alias(
                "flag_recall"
            ),
        )
    )
    tie_groups = ranked.groupBy("ranking", "urgency", "total").agg(
        F.count_if(needs_follow_up).alias("n_needed"),
        (F.col("total") - (F.min("before") + F.max("before")) / 2).alias(
            "rank_from_below"
        ),
    )
    n_positives = F.sum("n_needed").cast("double")
    mann_whitney_u = (
        F.sum(F.col("n_needed") * F.col("rank_from_below"))
        - n_positives * (n_positives + 1) / 2
    )
    auc = F.try_divide(
        mann_whitney_u, n_positives * (F.max("total") - n_positives)
    ).alias("auc")
    return workload_metrics.join(tie_groups.groupBy("ranking").agg(auc), "ranking")


def _priority_sort_key() -> Column:
    """Return an ascending sort key that puts the highest priority first.

    Rounding to nine decimals stops floating-point summation order from breaking ties.
    """
    return (-F.round("priority", 9)).alias("urgency")
