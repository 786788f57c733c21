"""CLI command handlers. Each runs a job and returns a summary; its docstring is the help text."""

import pkgutil
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from callsight.cli.options import (
    acoustic_model,
    build_audio_settings,
    audio_side,
    tables,
    text_model,
    build_text_settings,
    text_side,
)
from callsight.plans import emotion_upkeep, insight_upkeep
from callsight.plans.audio_job import run_audio_job
from callsight.plans.follow_up_job import run_follow_up_job
from callsight.plans.insight_job import merge_registry, run_insight_job
from callsight.plans.intake import validate_segments
from callsight.plans.requests import export_requests
from callsight.sources.audio_folder import stream_file_names
from callsight.streaming.batches import Schedule
from callsight.streaming.emotions import score_audio_from_notifications
from callsight.streaming.targets import compact


def _run_audio_job(spark: SparkSession, options: Namespace) -> object:
    """Predict an emotion for each segment of the pending recordings."""
    return run_audio_job(
        spark,
        *_build_audio_job_args(spark, options),
        settings=build_audio_settings(options),
        clear=options.clear,
        files_per_save=options.files_per_save,
        audit=options.audit_table,
    )


def _add_audio_job_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--clear", action="store_true", help="replace the table's content"
    )
    parser.add_argument(
        "--audit-table", metavar="TABLE", help="gets rejected and failed segments"
    )


def _run_audio_stream(spark: SparkSession, options: Namespace) -> object:
    """Score recordings as they appear in the audio folder."""
    score_audio_from_notifications(
        stream_file_names(spark, options.audio_folder),
        *_build_audio_job_args(spark, options),
        Schedule(options.checkpoint, options.interval),
        build_audio_settings(options),
    ).awaitTermination()
    return "no recording is waiting"


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, metavar="URI")
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when drained"
    )


def _run_insight_job(spark: SparkSession, options: Namespace) -> object:
    """Run the text model on pending calls and merge dates and providers from the registry."""
    result = run_insight_job(
        spark,
        options.transcript_segments,
        options.registry,
        options.insight_table,
        text_model(spark, options),
        settings=build_text_settings(options),
        only_pending=not options.all_calls,
        max_files=options.max_files,
        clear=options.clear,
        files_per_save=options.files_per_save,
    )
    return (
        f"{result.calls_analysed} calls analysed, {result.calls_failed} of them failed"
    )


def _add_insight_job_options(parser: ArgumentParser) -> None:
    tables("registry")(parser)
    parser.add_argument(
        "--clear", action="store_true", help="replace the table's content"
    )
    parser.add_argument(
        "--all-calls", action="store_true", help="also those that have a row"
    )


def _add_save_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-save", type=int, default=0, help="0 saves once, at the end"
    )


def _add_max_files_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-files", type=int, default=0, help="calls to ask about; 0 means all"
    )


def _run_follow_up_job(spark: SparkSession, options: Namespace) -> object:
    """Run the audio job and the insight job, then overwrite the worklist."""
    return run_follow_up_job(
        spark,
        audio_segments=options.audio_segments,
        audio=options.audio_folder,
        transcript_segments=options.transcript_segments,
        registry=options.registry,
        emotion_table=options.emotion_table,
        insight_table=options.insight_table,
        worklist_table=options.worklist_table,
        acoustic_model=acoustic_model(spark, options),
        text_model=text_model(spark, options),
        audio_settings=build_audio_settings(options),
        text_settings=build_text_settings(options),
        files_per_save=options.files_per_save,
        max_files=options.max_files,
        ledger_table=options.ledger_table,
    )


def _add_follow_up_options(parser: ArgumentParser) -> None:
    tables("registry", "worklist-table")(parser)
    parser.add_argument(
        "--ledger-table", metavar="TABLE", help="gets counts of all outcomes"
    )


def _export_requests(spark: SparkSession, options: Namespace) -> object:
    """Export batch inference requests for calls that still need a hosted model response."""
    input_tables = options.transcript_segments, options.insight_table, options.responses
    export_requests(spark, *input_tables, options.output, options.model_name)
    return f"written to {options.output}"


def _add_export_options(parser: ArgumentParser) -> None:
    tables("transcript-segments", "insight-table", "responses")(parser)
    parser.add_argument("--model-name", required=True)
    parser.add_argument("output", help="a folder that does not exist yet")


def _compact(spark: SparkSession, options: Namespace) -> object:
    """Compact a stopped stream's stored changes into its target table."""
    return f"{compact(spark, options.table)} rows"


def _merge_registry(spark: SparkSession, options: Namespace) -> object:
    """Update dates and providers, and record calls with conflicting registry entries."""
    merge_registry(
        spark, options.registry, options.insight_table, options.conflicts_table
    )
    return f"{spark.table(options.conflicts_table).count()} calls in conflict"


def _repair_emotions(spark: SparkSession, options: Namespace) -> object:
    """Rescore files that have only fallback rows, then append late-arriving segments."""
    job_args = (
        spark,
        *_build_audio_job_args(spark, options),
        build_audio_settings(options),
    )
    n_rescored = emotion_upkeep.redo_failed_files(*job_args).filter("redone").count()
    n_late = emotion_upkeep.append_late_segments(*job_args).filter("appended").count()
    return f"{n_rescored} files redone, {n_late} late segments appended"


def _repair_insights(spark: SparkSession, options: Namespace) -> object:
    """Backfill insight fields from stored answers, then reprocess calls that still have none."""
    target = options.insight_table
    settings = build_text_settings(options)
    insight_upkeep.upgrade_billing(spark, target, settings.parse_rule)
    n_repaired = (
        insight_upkeep.repair_insights(spark, target).filter("repaired").count()
    )
    model = text_model(spark, options)
    reprocessed = insight_upkeep.reprocess_calls(
        spark, options.transcript_segments, target, model, settings
    )
    return f"{n_repaired} rows parsed again, {reprocessed.count()} calls asked again"


def _deduplicate(spark: SparkSession, options: Namespace) -> object:
    """Deduplicate to one emotion row per segment and one insight row per call."""
    n_emotions = emotion_upkeep.deduplicate_emotions(spark, options.emotion_table)
    n_insights = insight_upkeep.deduplicate_insights(spark, options.insight_table)
    return f"{n_emotions} emotion rows and {n_insights} insight rows remain"


def _validate_segments(spark: SparkSession, options: Namespace) -> object:
    """Validate diarized segments and split them into accepted and quarantine tables."""
    n_accepted, n_rejected = validate_segments(
        spark, options.segments, options.accepted_table, options.quarantine_table
    )
    return f"{n_accepted} segments accepted, {n_rejected} quarantined"


def _query(spark: SparkSession, options: Namespace) -> object:
    """Run a predefined query on a dataset directory and write the result as Parquet."""
    query = pkgutil.resolve_name(f"callsight.queries.{options.name}")
    query(spark, options.data_dir).write.parquet(options.output)
    return f"written to {options.output}"


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", help="module and function, such as reports.follow_up_top"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")


def _build_audio_job_args(spark: SparkSession, options: Namespace) -> tuple:
    model = acoustic_model(spark, options)
    return options.audio_segments, options.audio_folder, options.emotion_table, model


# Maps each command name to its handler, followed by the option groups it uses.
COMMANDS = {
    "audio-job": (
        _run_audio_job,
        audio_side,
        _add_audio_job_options,
        _add_save_options,
    ),
    "watch-audio": (_run_audio_stream, audio_side, _add_stream_options),
    "insight-job": (
        _run_insight_job,
        text_side,
        _add_insight_job_options,
        _add_save_options,
        _add_max_files_option,
    ),
    "follow-up-job": (
        _run_follow_up_job,
        audio_side,
        text_side,
        _add_follow_up_options,
        _add_save_options,
        _add_max_files_option,
    ),
    "export-requests": (_export_requests, _add_export_options),
    "compact": (_compact, tables("table")),
    "merge-registry": (
        _merge_registry,
        tables("registry", "insight-table", "conflicts-table"),
    ),
    "repair-emotions": (_repair_emotions, audio_side),
    "repair-insights": (_repair_insights, text_side),
    "deduplicate": (_deduplicate, tables("emotion-table", "insight-table")),
    "validate-segments": (
        _validate_segments,
        tables("segments", "accepted-table", "quarantine-table"),
    ),
    "query": (_query, _add_query_options),
}
