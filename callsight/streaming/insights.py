"""Streaming jobs for text insights. Read their target tables through ``targets.current``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.answers import INSIGHT_FIELDS
from callsight.models.text import LineBasedModel, TextModel
from callsight.operators.asking import analyze_and_checkpoint, analyze_tallies
from callsight.operators.insights import (
    parse_logged_responses,
    unusable_reason,
    get_unusable_responses,
)
from callsight.operators.registry import get_latest_metadata
from callsight.operators.transcripts import with_line
from callsight.settings import DEFAULT_TEXT, TextSettings
from callsight.sources.shared import checkpoint
from callsight.sources.tables import Table
from callsight.streaming.batches import (
    Schedule,
    log_batch_and_read_history,
    deduplicate_stream,
)
from callsight.streaming.targets import ChangeType, StreamTarget

# Number of hash buckets that partition the segment log by call. Must not change once a log exists.
CALL_BUCKETS = 16


def analyze_arriving_segments(
    segments: DataFrame,
    target: str,
    log_table: str,
    model: TextModel,
    schedule: Schedule,
    settings: TextSettings = DEFAULT_TEXT,
) -> StreamingQuery:
    """Upsert one insight per call, rerunning the model whenever the call receives new segments.

    Segments are appended to ``log_table`` so that a late one is analyzed with the rest of its call.
    For a ``LineBasedModel``, the log stores the model's tallies instead, so no text is reprocessed.
    """
    table = StreamTarget(segments.sparkSession, target, "file_name", ChangeType.UPSERT)
    bucket = F.pmod(F.hash("audio_filename"), F.lit(CALL_BUCKETS))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if isinstance(model, LineBasedModel):
            new_tallies = model.tally(with_line(batch_df, settings.max_text))
            _, tallies = log_batch_and_read_history(
                new_tallies, batch_id, log_table, "audio_filename", bucket
            )
            insights = analyze_tallies(tallies, model, settings)
        else:
            _, history_df = log_batch_and_read_history(
                batch_df, batch_id, log_table, "audio_filename", bucket
            )
            insights, _ = analyze_and_checkpoint(history_df, model, settings)
        changes = insights.select(
            "file_name", "n_lines", *INSIGHT_FIELDS, "raw_llm_response"
        )
        table.write(changes, batch_id)

    return schedule.start(
        segments.dropna(subset="audio_filename").drop("created_at"), write_batch
    )


def load_arriving_responses(
    responses: DataFrame, target: str, quarantine_table: str, schedule: Schedule
) -> StreamingQuery:
    """Upsert each call's latest usable answer and ``n_answers``, and quarantine unusable answers.

    The state holds one row per call, plus the response ids seen so far to drop redeliveries.
    Updated calls and unusable answers are unioned into one stream so that a single checkpoint
    covers both tables.
    """
    parsed_df = parse_logged_responses(responses)
    answer_struct = F.struct("responded_at", "response_id", *INSIGHT_FIELDS)
    usable_answer = F.when(unusable_reason().isNull(), answer_struct).alias("answer")
    answers = parsed_df.dropna(subset="file_name").select(
        "file_name", "response_id", usable_answer
    )
    calls = (
        deduplicate_stream(answers, "response_id")
        .groupBy("file_name")
        .agg(F.max("answer").alias("newest"), F.count("*").alias("n_answers"))
    )
    unusable_df = deduplicate_stream(get_unusable_responses(parsed_df), "response_id")
    table = StreamTarget(responses.sparkSession, target, "file_name", ChangeType.UPSERT)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = responses.sparkSession
        checkpointed_df = checkpoint(batch_df)
        quarantined_df = checkpointed_df.dropna(subset="reason").select(
            unusable_df.columns
        )
        Table(spark, quarantine_table).append_batch(quarantined_df, batch_id)
        latest_df = checkpointed_df.dropna(subset="newest").select(
            "file_name", "n_answers", "newest.*"
        )
        changes = latest_df.select(
            "file_name", "response_id", "n_answers", *INSIGHT_FIELDS
        )
        table.write(changes, batch_id)

    return schedule.start(
        calls.unionByName(unusable_df, allowMissingColumns=True), write_batch, "update"
    )


def merge_arriving_registry(
    registry: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Update target rows with the date and provider from their call's latest registry row.

    The state holds the latest row per file name, so an older row that arrives late has no effect.
    """
    table = StreamTarget(registry.sparkSession, target, "file_name", ChangeType.UPDATE)
    return schedule.start(get_latest_metadata(registry), table.write, "update")
