"""Text job: analyze each call's transcript with a model and store the extracted insights."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.answers import INSIGHT_FIELDS
from callsight.models.text import TextModel
from callsight.operators.asking import analyze_and_checkpoint
from callsight.operators.files import split_into_batches
from callsight.operators.joins import semi_join, anti_join, join_lookup
from callsight.operators.registry import (
    get_consistent_metadata,
    get_conflicting_metadata,
)
from callsight.settings import DEFAULT_TEXT, TextSettings
from callsight.sources.inputs import Input, read_registry, read_segments
from callsight.sources.shared import compact_and_checkpoint, checkpoint_with_metrics
from callsight.sources.tables import Table

log = logging.getLogger(__name__)

ANSWER_COLUMNS = ["file_name", *INSIGHT_FIELDS, "raw_llm_response"]


@dataclass
class InsightRun:
    """Metrics for one run. ``calls_failed`` counts the ``calls_analysed`` with all-null insights."""

    calls_analysed: int = 0
    calls_failed: int = 0
    saves: int = 0


def run_insight_job(
    spark: SparkSession,
    segments: Input,
    registry: Input,
    target: str,
    model: TextModel,
    *,
    settings: TextSettings = DEFAULT_TEXT,
    only_pending: bool = True,
    max_files: int = 0,
    clear: bool = False,
    files_per_save: int = 0,
    max_saves: int = 0,
    record: Callable[[DataFrame], None] | None = None,
) -> InsightRun:
    """Add one row per call to the insight table ``target``.

    The target is first created or extended with any missing columns. Model answers are committed
    before dates and providers are merged, so they are not lost if the merge fails. A call the model
    fails on gets a row with null insight fields, which ``reprocess_calls`` can backfill later.

    :param only_pending: process only calls that have a file name and are missing from the target.
        Otherwise a new row is appended for every call.
    :param max_files: process at most this many calls, in ascending file name order; 0 means all.
    :param clear: overwrite the target with new rows for every call.
    :param files_per_save: pending calls to commit per batch, to limit the work lost if a run is
        interrupted; 0 commits once.
    :param max_saves: stop after this many batches; 0 means no limit.
    :param record: callback that receives each batch's answers just before they are committed.
    :raises ModelUnavailable: if the model fails on every call. Earlier commits are kept.
    """
    is_incremental = only_pending and not clear
    if files_per_save and not is_incremental:
        raise ValueError("only a run over the pending calls can resume from its saves")
    segments = read_segments(spark, segments)
    registry = read_registry(spark, registry)
    insights = Table(spark, target).ensure(schemas.INSIGHTS)
    batches = _iter_segment_batches(
        segments, insights.read() if is_incremental else None, max_files, files_per_save
    )
    run = InsightRun()
    for batch_segments in islice(batches, max_saves or None):
        analyzed, n_failed = analyze_and_checkpoint(batch_segments, model, settings)
        answers = analyzed.select(ANSWER_COLUMNS)
        if record:
            record(answers)
        if clear:
            enriched = join_lookup(
                answers, get_consistent_metadata(registry), ["file_name"]
            )
            run.calls_analysed += insights.replace(enriched)
        else:
            run.calls_analysed += insights.append(answers)
        run.calls_failed += n_failed
        run.saves += 1
    if not clear:
        merge_registry(spark, registry, target)
    elif not run.calls_analysed:
        insights.replace(insights.read().limit(0))
    log.info("%d calls analysed", run.calls_analysed)
    return run


def merge_registry(
    spark: SparkSession,
    registry: Input,
    target: str,
    conflicts_table: str | None = None,
) -> None:
    """Update ``call_date`` and ``provider_id`` in the target from the registry.

    Calls with conflicting registry rows are left unchanged and listed in ``conflicts_table``, if set.
    """
    registry = read_registry(spark, registry)
    insights = Table(spark, target)
    if conflicts_table:
        conflicts = semi_join(
            get_conflicting_metadata(registry), "file_name", insights.read()
        )
        Table(spark, conflicts_table).replace(conflicts)
    insights.merge(get_consistent_metadata(registry), ["file_name"], insert=False)


def _iter_segment_batches(
    segments: DataFrame,
    processed: DataFrame | None,
    max_files: int,
    files_per_save: int,
) -> Iterator[DataFrame]:
    """Yield the segments of the calls to analyze, one batch per commit.

    File names are selected first, so the text of other calls is scanned but never shuffled.
    """
    named_segments = segments.dropna(subset="audio_filename").drop("created_at")
    if (
        not max_files
        and not files_per_save
        and (processed is None or processed.isEmpty())
    ):
        yield segments if processed is None else named_segments
        return
    file_names = named_segments.select("audio_filename").distinct()
    if processed is not None:
        file_names = anti_join(file_names, "audio_filename", processed, "file_name")
    if max_files:
        file_names = file_names.orderBy("audio_filename").limit(max_files)
    file_names, (n_calls,) = checkpoint_with_metrics(file_names, F.count("*"))
    for batch in split_into_batches(file_names, n_calls, files_per_save):
        yield compact_and_checkpoint(
            batch.select(named_segments, "audio_filename"), "audio_filename"
        )
