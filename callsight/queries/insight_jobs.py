"""Insight table jobs, each run on a copy of the dataset's ``insight_history``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callsight import schemas
from callsight.functions.answers import CORE_FIELDS, ParseRule
from callsight.models.acoustic import LinearEmotionModel
from callsight.models.keywords import KeywordModel
from callsight.operators.joins import anti_join
from callsight.plans import insight_upkeep
from callsight.plans.follow_up_job import FollowUpRun, run_follow_up_job
from callsight.plans.insight_job import merge_registry, run_insight_job
from callsight.queries.emotion_jobs import MIN_FILES_PER_SAVE
from callsight.settings import TextSettings
from callsight.sources.inputs import Dataset
from callsight.sources.tables import Table
from callsight.sources.workspace import Workspace

FIRST_RUN_FILES = 10


def call_insight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an insight for every call, merge registry metadata and return the table."""
    dataset, _, target = _setup_job(spark, data_dir)
    settings = TextSettings(parse_rule=ParseRule.FIRST_PAIR)
    run_insight_job(*_job_args(dataset, target), settings=settings, only_pending=False)
    return _read_in_schema_order(target)


def call_insight_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending calls with a file limit, then without one, and return the new rows."""
    dataset, _, target = _setup_job(spark, data_dir)
    args = _job_args(dataset, target)
    run_insight_job(*args, max_files=FIRST_RUN_FILES)
    run_insight_job(*args)
    insights = _read_in_schema_order(target).dropna(subset="file_name")
    return anti_join(insights, "file_name", dataset.insight_history())


def call_insight_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the insight table, reprocess every call and return the rebuilt table."""
    dataset, _, target = _setup_job(spark, data_dir)
    run_insight_job(*_job_args(dataset, target), clear=True)
    return _read_in_schema_order(target)


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight table with call dates and providers updated from the registry."""
    dataset, workspace, target = _setup_job(spark, data_dir)
    merge_registry(
        spark, dataset.call_registry(), target.name, workspace.table("conflicts").name
    )
    return target.read()


def insight_billing_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``billing_mentioned``, backfill it from stored responses and return the table."""
    _, _, target = _setup_job(spark, data_dir)
    insight_upkeep.upgrade_billing(spark, target.name, ParseRule.FIRST_PAIR)
    return _read_in_schema_order(target)


def insight_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usable logged response for each call and return the insight table."""
    dataset, workspace, target = _setup_job(spark, data_dir)
    quarantine = workspace.table("quarantine")
    insight_upkeep.load_responses(
        spark, dataset.model_responses(), target.name, quarantine.name
    )
    return _read_in_schema_order(target)


def insight_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight table deduplicated to one row per call."""
    _, _, target = _setup_job(spark, data_dir)
    insight_upkeep.deduplicate_insights(spark, target.name)
    return target.read()


def insight_reparse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the raw responses of rows that failed parsing and return those rows."""
    _, _, target = _setup_job(spark, data_dir)
    reparsed = insight_upkeep.repair_insights(spark, target.name)
    return reparsed.select("file_name", *CORE_FIELDS, "repaired")


def insight_reprocess_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign calls without a usable insight to numbered batches for reprocessing."""
    dataset = Dataset(spark, data_dir)
    return insight_upkeep.plan_reprocessing(
        dataset.transcript_segments(), dataset.insight_history()
    )


def insight_reask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the model on calls without a usable insight and return the insight table."""
    dataset, _, target = _setup_job(spark, data_dir)
    model = KeywordModel.from_table(dataset.cue_words())
    insight_upkeep.reprocess_calls(
        spark, dataset.transcript_segments(), target.name, model
    )
    return _read_in_schema_order(target)


def follow_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the emotion and insight tables and return the follow-up worklist."""
    dataset, workspace, insight_table = _setup_job(spark, data_dir)
    _make_follow_up_runner(dataset, workspace, insight_table)()
    return workspace.table("worklist").read()


def follow_up_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of a follow-up job stopped and resumed after each stage's first batch.

    Batch size scales with the number of recordings or calls to keep the batch count bounded.
    """
    dataset, workspace, insight_table = _setup_job(spark, data_dir)
    ledger = workspace.table("ledger")
    run_job = partial(
        _make_follow_up_runner(dataset, workspace, insight_table),
        ledger_table=ledger.name,
    )
    initial_batch_size = max(MIN_FILES_PER_SAVE, dataset.audio_files().count() // 3)
    final_batch_size = max(
        initial_batch_size,
        dataset.transcript_segments().select("audio_filename").distinct().count() // 6,
    )
    run_job(files_per_save=initial_batch_size, max_audio_saves=1)
    run_job(files_per_save=initial_batch_size, max_text_saves=1)
    run_job(files_per_save=final_batch_size)
    return ledger.read()


def _make_follow_up_runner(
    dataset: Dataset, workspace: Workspace, insight_table: Table
) -> Callable[..., FollowUpRun]:
    return partial(
        run_follow_up_job,
        dataset.spark,
        audio_segments=dataset.audio_segments(),
        audio=dataset.audio_files(),
        transcript_segments=dataset.transcript_segments(),
        registry=dataset.call_registry(),
        emotion_table=workspace.table(
            "emotions", starting_as=dataset.emotion_history()
        ).name,
        insight_table=insight_table.name,
        worklist_table=workspace.table("worklist").name,
        acoustic_model=LinearEmotionModel.from_table(dataset.emotion_weights()),
        text_model=KeywordModel.from_table(dataset.cue_words()),
    )


def _setup_job(spark: SparkSession, data_dir: str) -> tuple[Dataset, Workspace, Table]:
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    return (
        dataset,
        workspace,
        workspace.table("insights", starting_as=dataset.insight_history()),
    )


def _job_args(dataset: Dataset, target: Table) -> tuple:
    """Return the ``run_insight_job`` arguments: session, segments, registry, target and model."""
    model = KeywordModel.from_table(dataset.cue_words())
    return (
        dataset.spark,
        dataset.transcript_segments(),
        dataset.call_registry(),
        target.name,
        model,
    )


def _read_in_schema_order(target: Table) -> DataFrame:
    """Read the table in declared column order, regardless of where a migration added a column."""
    return target.read().select(schemas.INSIGHTS.names)
