"""End-to-end pipeline that builds the follow-up worklist from audio and transcripts."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from callsight.models.acoustic import AcousticModel
from callsight.models.text import TextModel
from callsight.plans.audio_job import AudioRun, run_audio_job
from callsight.plans.insight_job import InsightRun, run_insight_job
from callsight.plans.ledger import Ledger
from callsight.reports.calls import call_overview
from callsight.reports.follow_up import worklist
from callsight.settings import DEFAULT_AUDIO, DEFAULT_TEXT, AudioSettings, TextSettings
from callsight.sources import inputs
from callsight.sources.audio_folder import AudioSource
from callsight.sources.inputs import Input
from callsight.sources.tables import Table


@dataclass(frozen=True)
class FollowUpRun:
    """Per-stage metrics for one run. Stages that did not run are None."""

    audio: AudioRun
    text: InsightRun | None = None
    calls_listed: int | None = None


def run_follow_up_job(
    spark: SparkSession,
    *,
    audio_segments: Input,
    audio: AudioSource,
    transcript_segments: Input,
    registry: Input,
    emotion_table: str,
    insight_table: str,
    worklist_table: str,
    acoustic_model: AcousticModel,
    text_model: TextModel,
    audio_settings: AudioSettings = DEFAULT_AUDIO,
    text_settings: TextSettings = DEFAULT_TEXT,
    files_per_save: int = 0,
    max_files: int = 0,
    max_audio_saves: int = 0,
    max_text_saves: int = 0,
    ledger_table: str | None = None,
) -> FollowUpRun:
    """Update the emotion and insight tables, then rebuild the worklist from them.

    A run that was stopped, or that failed because of a model outage, resumes on restart.
    Committed files and calls are never sent to a model again.

    :param files_per_save: files to commit per batch in each stage; 0 commits once per stage.
    :param max_files: send at most this many calls to the text model; 0 means all.
    :param max_audio_saves: stop the whole run after this many batches of the audio stage.
    :param max_text_saves: the same limit for the text stage. 0 means no limit.
    :param ledger_table: table for the ``Ledger`` of file, segment and call counts by outcome.
    """
    ledger = Ledger(spark, ledger_table) if ledger_table else None
    audio_run = run_audio_job(
        spark,
        audio_segments,
        audio,
        emotion_table,
        acoustic_model,
        settings=audio_settings,
        files_per_save=files_per_save,
        max_saves=max_audio_saves,
        record=ledger.record_files if ledger else None,
    )
    if 0 < max_audio_saves == audio_run.saves:
        return FollowUpRun(audio_run)

    text_run = run_insight_job(
        spark,
        transcript_segments,
        registry,
        insight_table,
        text_model,
        settings=text_settings,
        max_files=max_files,
        files_per_save=files_per_save,
        max_saves=max_text_saves,
        record=ledger.record_calls if ledger else None,
    )
    if 0 < max_text_saves == text_run.saves:
        return FollowUpRun(audio_run, text_run)

    emotions = inputs.emotion_table(spark, emotion_table)
    insights = Table(spark, insight_table)
    overview = call_overview(emotions.read(), insights.read())
    follow_up_calls = worklist(overview, inputs.read_registry(spark, registry))
    n_listed = Table(spark, worklist_table).replace(follow_up_calls)
    if ledger:
        ledger.store(n_listed)
    return FollowUpRun(audio_run, text_run, n_listed)
