"""Export pending calls as requests for a hosted text model's batch API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.text import INSTRUCTION
from callsight.models.chat import build_request_body
from callsight.operators.files import FileSet
from callsight.operators.insights import (
    get_calls_without_insight,
    parse_logged_responses,
    unusable_reason,
)
from callsight.operators.joins import anti_join
from callsight.operators.transcripts import build_prompts, build_transcripts
from callsight.sources.inputs import Input, read_input, read_segments
from callsight.sources.shared import checkpoint

_REQUEST_SCHEMA = """
    custom_id STRING,
    body STRUCT<
        messages ARRAY<STRUCT<content STRING>>,
        response_format STRUCT<json_schema STRUCT<schema STRUCT<required ARRAY<STRING>>>>
    >"""


def export_requests(
    spark: SparkSession,
    segments: Input,
    insights: Input,
    responses: Input,
    folder: str,
    model_name: str,
    instruction: str = INSTRUCTION,
) -> None:
    """Write one JSON line per call that has neither a usable insight nor a usable logged response.

    Each line has the call's file name as ``custom_id`` and the chat-completions request, with the
    full prompt and response schema, as ``body``. ``folder`` must not already exist.
    """
    segments = read_segments(spark, segments)
    existing_insights = read_input(spark, insights, schemas.INSIGHTS_WITHOUT_BILLING)
    parsed = parse_logged_responses(read_input(spark, responses, schemas.RESPONSES))
    usable_responses = parsed.filter(unusable_reason().isNull())
    pending_calls = anti_join(
        get_calls_without_insight(segments, existing_insights),
        "file_name",
        usable_responses,
    )
    pending_files = FileSet(checkpoint(pending_calls.select("file_name")))
    prompts = build_prompts(
        build_transcripts(pending_files.select(segments, "audio_filename")), instruction
    )
    request = {
        "custom_id": F.col("audio_filename"),
        "method": "POST",
        "url": "/v1/chat/completions",
        "body": build_request_body(model_name, F.col("prompt")),
    }
    prompts.select(F.to_json(_as_column(request))).write.text(folder)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported ``request`` with its ``file_name``, ``prompt`` and ``required_keys``."""
    decoded = F.from_json(
        "value", _REQUEST_SCHEMA, {"maxStringLen": str(2**31 - 1)}
    ).alias("decoded")
    required_keys = F.array_join(
        "decoded.body.response_format.json_schema.schema.required", ","
    )
    lines = spark.read.text(folder).select("value", decoded)
    return lines.select(
        F.col("decoded.custom_id").alias("file_name"),
        F.col("decoded.body.messages")[0]["content"].alias("prompt"),
        required_keys.alias("required_keys"),
        F.col("value").alias("request"),
    )


def _as_column(value: object) -> Column:
    if isinstance(value, dict):
        return F.struct(*[_as_column(item).alias(key) for key, item in value.items()])
    return F.array(*map(_as_column, value)) if isinstance(value, list) else F.lit(value)
