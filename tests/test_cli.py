"""Tests for running jobs from the CLI against catalog tables and a folder of recordings."""

import pytest

from callsight.cli import main
from callsight.operators.insights import get_calls_without_insight
from callsight.queries.insight_jobs import follow_up_job
from callsight.sources.inputs import Dataset
from tests.support import assert_rows, read_table_rows


@pytest.fixture
def stored(spark, workspace, tiny_dir):
    return lambda name: workspace.table(
        name, Dataset(spark, tiny_dir).unchecked(name)
    ).name


@pytest.fixture
def audio_options(stored, tiny_dir, tmp_path):
    for file in read_table_rows(tiny_dir, "audio_files"):
        (tmp_path / file["file_name"]).write_bytes(file["audio_bytes"])
    return [
        f"--audio-segments={stored('audio_segments')}",
        f"--audio-folder={tmp_path}",
        f"--emotion-table={stored('emotion_history')}",
        f"--weights-table={stored('emotion_weights')}",
    ]


@pytest.fixture
def text_options(stored):
    return [
        f"--transcript-segments={stored('transcript_segments')}",
        f"--insight-table={stored('insight_history')}",
        f"--cue-words-table={stored('cue_words')}",
    ]


@pytest.fixture
def registry(stored):
    return f"--registry={stored('call_registry')}"


@pytest.fixture
def run(capsys):
    def run_and_capture_stdout(*args):
        main(args)
        return capsys.readouterr().out

    return run_and_capture_stdout


def test_audio_and_insight_jobs_are_noops_after_follow_up_job(
    spark, workspace, tiny_dir, audio_options, text_options, registry, run
):
    worklist = workspace.table("worklist")
    run(
        "follow-up-job",
        *audio_options,
        *text_options,
        registry,
        "--worklist-table",
        worklist.name,
    )
    assert_rows(worklist.read(), follow_up_job(spark, tiny_dir).collect())
    assert "rows_written=0" in run("audio-job", *audio_options)
    assert (
        run("insight-job", *text_options, registry)
        == "0 calls analysed, 0 of them failed\n"
    )


def test_audio_job_is_noop_after_watch_audio(workspace, audio_options, run):
    emotions = workspace.table("emotion_history")
    n_before = emotions.read().count()
    run("watch-audio", *audio_options, "--checkpoint", workspace.path("checkpoint"))
    assert emotions.read().count() > n_before
    assert "rows_written=0" in run("audio-job", *audio_options)
    assert "late segments appended" in run("repair-emotions", *audio_options)


def test_maintenance_leaves_one_valid_row_per_call(
    workspace, stored, text_options, registry, run
):
    insights = workspace.table("insight_history")
    conflicts = workspace.table("conflicts")
    table_option = f"--insight-table={insights.name}"
    run("repair-insights", *text_options)
    run("merge-registry", registry, table_option, "--conflicts-table", conflicts.name)
    run("deduplicate", table_option, "--emotion-table", stored("emotion_history"))
    insights_df = insights.read()
    assert insights_df.count() == insights_df.select("file_name").distinct().count()
    assert get_calls_without_insight(
        workspace.table("transcript_segments").read(), insights_df
    ).isEmpty()
    assert conflicts.exists()


def test_validation_reports_accepted_and_quarantined_counts(workspace, stored, run):
    accepted = workspace.table("accepted")
    quarantine = workspace.table("quarantine")
    table_options = (
        f"--accepted-table={accepted.name}",
        f"--quarantine-table={quarantine.name}",
    )
    stdout = run(
        "validate-segments", "--segments", stored("transcript_segments"), *table_options
    )
    n_accepted = accepted.read().count()
    n_rejected = quarantine.read().count()
    assert stdout == f"{n_accepted} segments accepted, {n_rejected} quarantined\n"


def test_query_result_is_written_as_parquet(spark, tiny_dir, tmp_path):
    main(["query", "reports.follow_up_top", tiny_dir, str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
