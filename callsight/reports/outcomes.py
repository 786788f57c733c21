"""Call outcome reports by provider, day, topic and billing mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import is_distress, is_scored
from callsight.functions.values import is_patient, is_provider, share_of_group_total
from callsight.operators.registry import get_consistent_metadata
from callsight.sources.shared import checkpoint

TREND_DAYS = 7


def provider_scorecard(overview: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up outcomes by provider and month, by provider, and overall, as labelled by ``grain``."""
    calls = overview.join(get_consistent_metadata(registry), "file_name", "left")
    grain = (
        F.when(F.grouping("provider_id") == 1, "all")
        .when(F.grouping("month_start") == 1, "provider")
        .otherwise("month")
    )
    # An empty rollup has no grand total. An all-null row guarantees one without counting as a call.
    placeholder_row = overview.sparkSession.range(1).select()
    rolled_up = (
        calls.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("month_start", F.trunc("call_date", "month"))
        .rollup("provider_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.count("file_name").alias("n_calls"),
            _n_negative(),
            *_rates()
        )
        .filter((F.col("n_calls") > 0) | (F.col("grain") == "all"))
    )
    return rolled_up.select("grain", *rolled_up.drop("grain").columns)


def daily_sentiment_trend(findings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count negative and unresolved calls per day, with the trailing 7-day negative share."""
    dated_calls = findings.join(
        get_consistent_metadata(registry).dropna(subset="call_date"), "file_name"
    )
    daily_counts = dated_calls.groupBy("call_date").agg(
        _n_calls(),
        F.count_if(F.col("overall_sentiment") == "negative").alias("n_negative"),
        F.count_if(~F.col("resolved")).alias("n_unresolved"),
    )
    with_lags = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(TREND_DAYS - 1)))
    )
    same_day_aggs = [
        F.max(F.when(F.col("age") == 0, F.col(column))).alias(column)
        for column in ("n_calls", "n_negative", "n_unresolved")
    ]
    return (
        with_lags.groupBy(F.date_add("call_date", "age").alias("call_date"))
        .agg(
            *same_day_aggs,
            (F.sum("n_negative") / F.sum("n_calls")).alias("negative_share_7d")
        )
        .dropna(subset="n_calls")
    )


def topic_outcomes(overview: DataFrame) -> DataFrame:
    """Compute call counts, share of calls, resolution rate and mean distress per topic."""
    calls = overview.filter("has_text")
    topics = checkpoint(
        calls.groupBy("topic").agg(_n_calls(), _n_negative(), *_rates())
    )
    share = F.col("n_calls") / topics.agg(F.sum("n_calls")).scalar()
    return topics.select("topic", "n_calls", share.alias("share"), *topics.columns[2:])


def billing_outcomes(
    segments: DataFrame, mentions: DataFrame, overview: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate outcomes and duration of the calls in ``segments`` by who mentioned billing."""
    by_provider = F.bool_or(is_provider())
    by_patient = F.bool_or(is_patient())
    party = (
        F.when(by_provider & by_patient, "both")
        .when(by_provider, "provider")
        .when(by_patient, "patient")
    )
    file_name = F.col("audio_filename").alias("file_name")
    parties = mentions.groupBy(file_name).agg(party.alias("party"))
    durations = registry.groupBy("file_name").agg(
        F.max("duration_sec").alias("duration_sec")
    )
    return (
        segments.select(file_name)
        .dropna()
        .distinct()
        .join(parties, "file_name", "left")
        .join(overview, "file_name", "left")
        .join(durations, "file_name", "left")
        .groupBy(F.coalesce("party", F.lit("neither")).alias("mentioned_by"))
        .agg(_n_calls(), *_rates(), F.avg("duration_sec").alias("mean_duration_sec"))
    )


def voice_text_agreement(emotions: DataFrame, findings: DataFrame) -> DataFrame:
    """Cross-tabulate calls by the patient's text sentiment and whether they mostly sounded distressed."""
    is_mostly_distressed = 2 * F.count_if(is_distress()) > F.count("*")
    voice_labels = (
        emotions.filter(is_scored() & is_patient())
        .groupBy(F.col("audio_filename").alias("file_name"))
        .agg(
            F.when(is_mostly_distressed, "distressed")
            .otherwise("settled")
            .alias("voice")
        )
    )
    return (
        voice_labels.join(findings.dropna(subset="patient_sentiment"), "file_name")
        .groupBy("voice", "patient_sentiment")
        .agg(_n_calls())
        .withColumn("share", share_of_group_total("n_calls", "patient_sentiment"))
    )


def _n_calls() -> Column:
    return F.count("*").alias("n_calls")


def _n_negative() -> Column:
    return F.count_if(F.col("patient_sentiment") == "negative").alias("n_negative")


def _rates() -> list[Column]:
    return [
        F.avg(F.col("resolved").cast("int")).alias("resolution_rate"),
        F.avg("distress").alias("mean_distress"),
    ]
