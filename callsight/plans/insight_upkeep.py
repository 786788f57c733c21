"""Idempotent jobs that load, migrate and repair the insight table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.answers import (
    CORE_FIELDS,
    ParseRule,
    extract_answer_fields,
    parse_answer_json,
    has_any_non_null,
)
from callsight.functions.values import integer_divide
from callsight.models.text import TextModel
from callsight.operators.asking import analyze_and_checkpoint
from callsight.operators.files import FileSet
from callsight.operators.groups import with_global_index
from callsight.operators.insights import (
    get_calls_without_insight,
    get_most_complete_insights,
    get_latest_responses,
    parse_answers,
    parse_logged_responses,
    unusable_reason,
    get_unusable_responses,
)
from callsight.operators.joins import anti_join
from callsight.plans.insight_job import ANSWER_COLUMNS
from callsight.settings import DEFAULT_TEXT, TextSettings
from callsight.sources.inputs import Input, read_input, read_segments
from callsight.sources.shared import checkpoint
from callsight.sources.tables import Table

CALLS_PER_REPROCESS_BATCH = 10


def upgrade_billing(
    spark: SparkSession, target: str, rule: ParseRule = ParseRule.TOLERANT
) -> None:
    """Add the ``billing_mentioned`` column if missing and backfill it from the stored raw answers."""
    insights = Table(spark, target).ensure(schemas.INSIGHTS)
    parsed = insights.read().withColumn(
        "_object", parse_answer_json(F.col("raw_llm_response"), rule)
    )
    billing = F.coalesce(
        "billing_mentioned",
        extract_answer_fields(F.col("_object"))["billing_mentioned"],
    )
    insights.replace(parsed.withColumn("billing_mentioned", billing).drop("_object"))


def load_responses(
    spark: SparkSession, responses: Input, target: str, quarantine: str
) -> None:
    """Upsert the latest usable logged response per call; append unusable ones to ``quarantine``."""
    insights = Table(spark, target).ensure(schemas.INSIGHTS)
    parsed = checkpoint(
        parse_logged_responses(read_input(spark, responses, schemas.RESPONSES))
    )
    unusable = get_unusable_responses(parsed).distinct()
    quarantine_table = Table(spark, quarantine).ensure(unusable.schema)
    quarantine_table.append(anti_join(unusable, "response_id", quarantine_table.read()))
    latest_responses = get_latest_responses(parsed.filter(unusable_reason().isNull()))
    updates = latest_responses.withColumnRenamed(
        "response_text", "raw_llm_response"
    ).select(ANSWER_COLUMNS)
    insights.merge(updates, ["file_name"], insert=True)


def deduplicate_insights(spark: SparkSession, target: str) -> int:
    """Keep only the most complete row per call with a file name; return the remaining row count."""
    insights = Table(spark, target)
    return insights.replace(get_most_complete_insights(insights.read()))


def repair_insights(spark: SparkSession, target: str) -> DataFrame:
    """Reparse the raw answers of rows whose core fields are all null, using the tolerant rule.

    Returns the reparsed rows as stored, with a ``repaired`` flag.
    """
    insights = Table(spark, target)
    existing = insights.read()
    reparsed = parse_answers(
        existing.filter(~has_any_non_null(CORE_FIELDS)),
        "raw_llm_response",
        ParseRule.TOLERANT,
        CORE_FIELDS,
    )
    updates = checkpoint(reparsed.select(existing.columns))
    insights.replace(
        existing.filter(has_any_non_null(CORE_FIELDS)).unionByName(updates)
    )
    return updates.withColumn("repaired", has_any_non_null(CORE_FIELDS))


def plan_reprocessing(
    segments: DataFrame,
    insights: DataFrame,
    batch_size: int = CALLS_PER_REPROCESS_BATCH,
) -> DataFrame:
    """Return calls without a usable insight, with a zero-based ``batch_index`` in file name order."""
    calls = with_global_index(
        get_calls_without_insight(segments, insights), ["file_name"], "position"
    )
    return calls.withColumn(
        "batch_index", integer_divide(F.col("position"), batch_size)
    ).drop("position")


def reprocess_calls(
    spark: SparkSession,
    segments: Input,
    target: str,
    model: TextModel,
    settings: TextSettings = DEFAULT_TEXT,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Rerun the model on calls without a usable insight, then upsert and return the answers.

    ``calls`` restricts the run to its ``file_name`` values, such as selected batches from
    ``plan_reprocessing``. Answers whose core fields are all null leave existing rows unchanged.
    """
    segments = read_segments(spark, segments)
    insights = Table(spark, target).ensure(schemas.INSIGHTS)
    file_names = get_calls_without_insight(segments, insights.read()).select(
        "file_name"
    )
    if calls is not None:
        file_names = file_names.join(calls, "file_name", "left_semi")
    retry_segments = FileSet(checkpoint(file_names)).select(segments, "audio_filename")
    analyzed, _ = analyze_and_checkpoint(retry_segments, model, settings)
    answers = analyzed.select(ANSWER_COLUMNS)
    insights.merge(
        answers.filter(has_any_non_null(CORE_FIELDS)), ["file_name"], insert=True
    )
    return answers
