"""Operational reports on call coverage gaps and records rejected by the jobs' limits."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.answers import INSIGHT_FIELDS, ParseRule, has_any_non_null
from callsight.functions.text import normalize_text
from callsight.functions.values import (
    has_finite_times,
    share_of_group_total,
    speaker_role,
)
from callsight.operators.accounts import (
    summarize_files,
    get_pending_files_with_audio,
    add_marker_segments,
)
from callsight.operators.emotions import SEGMENT_KEY
from callsight.operators.insights import parse_logged_responses
from callsight.operators.joins import semi_join
from callsight.operators.segments import validate_segments
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.shared import checkpoint

LENGTH_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def audio_run_summary(
    segments: DataFrame,
    recordings: DataFrame,
    emotions: DataFrame,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Preview how the next audio job run will handle each pending file and its segments.

    A file whose ``status`` is not ``written`` stays pending and is retried on every run.
    """
    pending_files = checkpoint(
        get_pending_files_with_audio(segments, recordings, emotions)
    )
    files_with_audio = pending_files.filter("n_stored > 0")
    pending_segments = semi_join(segments, "audio_filename", files_with_audio).select(
        SEGMENT_KEY
    )
    validated = validate_segments(
        add_marker_segments(pending_segments, files_with_audio), recordings, settings
    )
    return summarize_files(pending_files, validated)


def response_failures(responses: DataFrame) -> DataFrame:
    """Count daily responses by outcome: missing, parsed, needing the tolerant rule, or unusable."""
    first_pair_parsed = parse_logged_responses(responses, ParseRule.FIRST_PAIR)
    with_parse_flag = first_pair_parsed.withColumn(
        "first_pair_works", has_any_non_null(INSIGHT_FIELDS)
    )
    outcome = (
        F.when(F.coalesce("response_text", F.lit("")) == "", "no answer")
        .when(F.col("first_pair_works"), "parsed")
        .when(has_any_non_null(INSIGHT_FIELDS), "rescued")
        .otherwise("unusable")
    )
    day = F.col("responded_at").cast("date")
    return (
        parse_logged_responses(with_parse_flag, ParseRule.TOLERANT)
        .select(
            "response_id",
            "file_name",
            day.alias("response_date"),
            outcome.alias("outcome"),
        )
        .distinct()
        .groupBy("response_date", "outcome")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("file_name").alias("n_calls"),
        )
        .withColumn("share", share_of_group_total("n_responses", "response_date"))
    )


def answer_consistency(responses: DataFrame) -> DataFrame:
    """Measure agreement per insight field across repeated text model responses for the same call.

    ``n_calls`` counts calls with a non-null file name and at least two responses that populate the
    field. ``n_alike`` counts those where all values match, ignoring case and whitespace.
    """
    parsed = parse_logged_responses(responses.dropna(subset="file_name"))
    field_values = parsed.unpivot(
        ["file_name", "response_id"], INSIGHT_FIELDS, "field", "value"
    )
    repeated_fields = (
        field_values.dropna(subset="value")
        .withColumn("value", normalize_text(F.col("value")))
        .groupBy("file_name", "field")
        .agg(
            (F.min("response_id") < F.max("response_id")).alias("is_repeated"),
            (F.min("value") == F.max("value")).alias("is_alike"),
        )
        .filter("is_repeated")
    )
    return repeated_fields.groupBy("field").agg(
        F.count("*").alias("n_calls"),
        F.count_if("is_alike").alias("n_alike"),
        F.avg(F.col("is_alike").cast("int")).alias("share_alike"),
    )


def call_coverage(names_by_flag: Mapping[str, DataFrame]) -> DataFrame:
    """Count the calls in each combination of tables. Each input is a single column of file names."""
    tagged_dfs = [
        file_names.toDF("name").dropna().withColumn("table", F.lit(index))
        for index, file_names in enumerate(names_by_flag.values())
    ]
    presence_flags = [
        F.bool_or(F.col("table") == index).alias(flag)
        for index, flag in enumerate(names_by_flag)
    ]
    calls = (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("name").agg(*presence_flags)
    )
    return calls.groupBy(*names_by_flag).agg(F.count("*").alias("n_calls"))


def segment_length_quantiles(segments: DataFrame) -> DataFrame:
    """Estimate segment duration percentiles per party and for ``all``, within 0.1% rank error."""
    duration = F.col("end_sec") - F.col("start_sec")
    party = F.explode(F.array(F.coalesce(speaker_role(), F.lit("other")), F.lit("all")))
    percentiles = F.percentile_approx(duration, list(LENGTH_PERCENTILES.values()), 1000)
    return (
        segments.filter(has_finite_times() & (duration > 0))
        .withColumn("party", party)
        .groupBy("party")
        .agg(
            F.count("*").alias("n_segments"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(LENGTH_PERCENTILES)
            ],
        )
    )
