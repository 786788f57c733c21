"""Text model inference on call transcripts, with one prompt per call or per window."""

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callsight.functions.answers import INSIGHT_FIELDS, has_any_non_null
from callsight.functions.values import evaluate_once
from callsight.models.loading import ModelUnavailable, get_model_loader
from callsight.models.text import ExpressionModel, LineBasedModel, TextModel
from callsight.operators.groups import GroupOps, ChunkedGroupOps, apply_per_group
from callsight.operators.insights import parse_answers
from callsight.operators.transcripts import (
    CALL_KEY,
    WINDOW_CHARS,
    assemble_transcripts,
    build_prompts,
    build_transcript_windows,
    with_line,
)
from callsight.schemas import build_schema
from callsight.settings import DEFAULT_TEXT, TextSettings
from callsight.sources.shared import checkpoint_with_metrics

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = build_schema(raw_llm_response=StringType(), error=StringType())
_HEALTH_CHECK_TRANSCRIPT = (
    "LEFT: How can I help you?\nRIGHT: I would like to move my appointment."
)


def analyze_calls(
    segments: DataFrame, model: TextModel, settings: TextSettings = DEFAULT_TEXT
) -> DataFrame:
    """Return one row per call with ``file_name``, ``n_lines``, the response and the insight fields.

    The model is queried once per call with the full transcript, regardless of length, and its raw
    response is preserved. A rejected prompt is recorded in the call's ``error`` column. Lines for a
    hot key are sorted across many tasks; a ``LineBasedModel`` produces the same response without
    collecting them into one task.
    """

    def analyze(lines: DataFrame, group_ops: GroupOps) -> DataFrame:
        if isinstance(group_ops, ChunkedGroupOps) and isinstance(model, LineBasedModel):
            return analyze_tallies(model.tally(lines), model, settings)
        transcripts = assemble_transcripts(lines, group_ops).withColumnRenamed(
            CALL_KEY, "file_name"
        )
        return _query_and_parse(transcripts, model, settings)

    return apply_per_group(with_line(segments, settings.max_text), CALL_KEY, analyze)


def analyze_tallies(
    tallies: DataFrame, model: LineBasedModel, settings: TextSettings
) -> DataFrame:
    """Compute the same output as ``analyze_calls`` from the model's pre-aggregated ``tallies``."""
    responses = model.answer_tallies(tallies).withColumn(
        "error", F.lit(None).cast("string")
    )
    renamed = responses.withColumnRenamed(CALL_KEY, "file_name")
    return parse_answers(renamed, "raw_llm_response", settings.parse_rule)


def analyze_and_checkpoint(
    segments: DataFrame, model: TextModel, settings: TextSettings
) -> tuple[DataFrame, int]:
    """Return the checkpointed result of ``analyze_calls`` and the number of failed calls.

    The checkpoint avoids querying the model again. Errors and responses with no parsed fields both
    count as failures and are logged. If every call fails, a health check runs on a short, typical
    transcript. If that fails too, ``ModelUnavailable`` is raised so that empty rows do not
    overwrite good ones or mark calls as processed.
    """
    failure_reason = F.when(
        ~has_any_non_null(INSIGHT_FIELDS),
        F.coalesce("error", F.lit("no field in the answer")),
    )
    results, (n_calls, n_failed, sample_error) = checkpoint_with_metrics(
        analyze_calls(segments, model, settings),
        F.count("*"),
        F.count(failure_reason),
        F.min(failure_reason),
    )
    if 0 < n_calls == n_failed and not _passes_health_check(
        segments.sparkSession, model, settings
    ):
        raise ModelUnavailable(f"the text model answers nothing: {sample_error}")
    if n_failed:
        log.warning(
            "the model failed on %d calls, for example with %s", n_failed, sample_error
        )
    return results, n_failed


def analyze_windows(
    segments: DataFrame,
    model: TextModel,
    settings: TextSettings = DEFAULT_TEXT,
    window_chars: int = WINDOW_CHARS,
) -> DataFrame:
    """Return the insight fields for each transcript window, to locate events within a call.

    A window contains the lines that start within a span of ``window_chars`` characters. Also use
    this for calls that exceed the model's context length.
    """
    windows = build_transcript_windows(segments, window_chars, settings.max_text)
    renamed = windows.withColumnsRenamed(
        {CALL_KEY: "file_name", "window_text": "transcript"}
    )
    return _query_and_parse(renamed, model, settings)


def query_model(
    prompts: DataFrame, model: TextModel, concurrency: int = 1
) -> DataFrame:
    """Replace ``prompt`` with ``raw_llm_response`` and ``error``, which is set on failed rows."""
    if isinstance(model, ExpressionModel):
        response = evaluate_once(model.answer(F.col("prompt")))
        responses = prompts.withColumn("raw_llm_response", response)
        return responses.withColumn("error", F.lit(None).cast("string")).drop("prompt")
    load_model = get_model_loader(model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = load_model()

        def try_predict(prompt: str) -> tuple[bytes | None, str | None]:
            try:
                return str.encode(predict(prompt)), None
            except ModelUnavailable:
                raise
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"

        with ThreadPoolExecutor(concurrency) as pool:
            map_fn = pool.map if concurrency > 1 else map
            for batch in batches:
                results = list(map_fn(try_predict, batch["prompt"].to_pylist()))
                text_type, output_batch = batch["prompt"].type, batch.drop_columns(
                    "prompt"
                )
                for index, name in enumerate(_RESPONSE_SCHEMA.names):
                    values = pa.array([result[index] for result in results], text_type)
                    output_batch = output_batch.append_column(name, values)
                yield output_batch

    return prompts.mapInArrow(
        predict_batches, StructType([*prompts.drop("prompt").schema, *_RESPONSE_SCHEMA])
    )


def _query_and_parse(
    transcripts: DataFrame, model: TextModel, settings: TextSettings
) -> DataFrame:
    responses = query_model(
        build_prompts(transcripts, settings.instruction), model, settings.concurrency
    )
    return parse_answers(responses, "raw_llm_response", settings.parse_rule)


def _passes_health_check(
    spark: SparkSession, model: TextModel, settings: TextSettings
) -> bool:
    sample = spark.range(1, numPartitions=1).withColumn(
        "transcript", F.lit(_HEALTH_CHECK_TRANSCRIPT)
    )
    return (
        _query_and_parse(sample, model, settings)
        .select(has_any_non_null(INSIGHT_FIELDS))
        .first()[0]
    )
