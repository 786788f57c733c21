"""Parse LLM responses into insight rows and deduplicate them per call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.answers import (
    CORE_FIELDS,
    INSIGHT_FIELDS,
    ParseRule,
    extract_answer_fields,
    parse_answer_json,
    has_any_non_null,
    is_parsed,
)
from callsight.functions.values import evaluate_once
from callsight.operators.groups import first_per_group
from callsight.schemas import RESPONSES


def parse_answers(
    df: DataFrame,
    answer_col: str,
    rule: ParseRule,
    fields: Sequence[str] = INSIGHT_FIELDS,
) -> DataFrame:
    """Extract ``fields`` from ``answer_col`` and add a ``parsed`` flag for valid JSON."""
    json_object = F.col("_object")
    field_exprs = {
        name: expr
        for name, expr in extract_answer_fields(json_object).items()
        if name in fields
    }
    json_df = df.withColumn(
        "_object", evaluate_once(parse_answer_json(F.col(answer_col), rule))
    )
    return json_df.withColumns({"parsed": is_parsed(json_object), **field_exprs}).drop(
        "_object"
    )


def parse_logged_responses(
    responses: DataFrame, rule: ParseRule = ParseRule.TOLERANT
) -> DataFrame:
    """Parse the insight fields from a hosted model's logged responses.

    Duplicate deliveries are kept, as deduplication is cheaper once the raw text has been dropped.
    """
    return parse_answers(responses, "response_text", rule)


def unusable_reason() -> Column:
    """Return the rejection reason for a ``parse_logged_responses`` row, or null if it is usable."""
    return (
        F.when(F.col("file_name").isNull(), "no file name")
        .when(F.coalesce("response_text", F.lit("")) == "", "no answer")
        .when(~F.col("parsed"), "no valid JSON object")
        .when(~has_any_non_null(INSIGHT_FIELDS), "no insight field")
    )


def get_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the logged responses that cannot produce an insight, with the ``reason``."""
    validated_df = parsed_df.select(*RESPONSES.names, unusable_reason().alias("reason"))
    return validated_df.filter(F.col("reason").isNotNull())


def get_latest_responses(usable_df: DataFrame) -> DataFrame:
    """Return the latest response for each call, breaking ties by highest ``response_id``."""
    sort_order = [F.col("responded_at").desc_nulls_last(), F.desc("response_id")]
    return first_per_group(usable_df, ["file_name"], sort_order)


def get_most_complete_insights(insights: DataFrame) -> DataFrame:
    """Return the row with the most non-null core fields for each non-null ``file_name``.

    Ties are broken by column values in ascending order.
    """
    n_fields = sum(F.col(field).isNotNull().cast("int") for field in CORE_FIELDS)
    priority_cols = ["raw_llm_response", "call_date", "provider_id", *CORE_FIELDS]
    tiebreak_cols = dict.fromkeys([*priority_cols, *insights.drop("file_name").columns])
    sort_order = [
        n_fields.desc(),
        *[F.col(column).asc_nulls_last() for column in tiebreak_cols],
    ]
    non_null_df = insights.filter(F.col("file_name").isNotNull())
    return first_per_group(non_null_df, ["file_name"], sort_order)


def get_calls_without_insight(segments: DataFrame, insights: DataFrame) -> DataFrame:
    """Return the calls with no core field populated in any insight, and their ``n_attempts``.

    Null file names are excluded.
    """
    calls = (
        segments.select(F.col("audio_filename").alias("file_name")).dropna().distinct()
    )
    attempts = insights.groupBy("file_name").agg(
        F.count("*").alias("n_attempts"),
        F.bool_or(has_any_non_null(CORE_FIELDS)).alias("usable"),
    )
    missing_df = calls.join(attempts, "file_name", "left").filter(
        ~F.col("usable").eqNullSafe(True)
    )
    return missing_df.select(
        "file_name", F.coalesce("n_attempts", F.lit(0)).alias("n_attempts")
    )
