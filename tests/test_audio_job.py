"""Tests for the audio job and emotion table maintenance. All recordings are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from callsight import schemas
from callsight.models.acoustic import LinearEmotionModel, OnnxEmotionModel
from callsight.models.loading import ModelUnavailable
from callsight.operators import files, joins, spans as span_operators
from callsight.operators.probes import SAMPLES
from callsight.operators.recordings import cut_blocks
from callsight.operators.spans import extract_span_features, with_span
from callsight.plans import emotion_upkeep
from callsight.plans.audio_job import run_audio_job
from callsight.plans.intake import ingest_audio
from callsight.session import session_settings
from callsight.settings import DEFAULT_AUDIO
from callsight.sources.audio_folder import HIDDEN_FILE_REASON, read_audio_folder
from callsight.sources.codecs import decode_any
from callsight.sources.inputs import Dataset, SchemaMismatchError
from tests import sound
from tests.support import assert_rows, crash_on_first_attempt, create_df

EDGE_CASE_FILENAMES = ["a+b %41 [1].wav", "it's {x}.WAV", "plain"]
ALWAYS_CALM_MODEL = LinearEmotionModel(((0.0, 0.0, 0.0, 0.0), (90.0, 0.0, 0.0, 0.0)))


@pytest.fixture
def folder(tmp_path):
    for name in EDGE_CASE_FILENAMES:
        (tmp_path / name).write_bytes(sound.wav(sound.generate_noise(3, 8000, 2), 8000))
    (tmp_path / "silent").write_bytes(sound.wav(np.zeros((48000, 1), "<i2")))
    (tmp_path / "mu-law").write_bytes(
        sound.wav(np.ones((48000, 1), "u1"), tag=7, bits=8)
    )
    return str(tmp_path)


@pytest.fixture
def segments(spark):
    time_ranges = {"fit": (0.0, 2.0), "short": (2.0, 2.5), "beyond": (2.0, 3.5)}
    names = [*EDGE_CASE_FILENAMES, "silent", "mu-law", "missing", None]
    rows = [
        (name, "LEFT", text, *span)
        for name in names
        for text, span in time_ranges.items()
    ]
    return create_df(spark, schemas.SEGMENTS, rows)


@pytest.fixture
def target(workspace):
    return workspace.table("emotions")


@pytest.fixture(params=[files.MAX_LISTED_NAMES, 1], ids=["listed", "joined"])
def few_or_many_files(request, monkeypatch):
    monkeypatch.setattr(files, "MAX_LISTED_NAMES", request.param)
    monkeypatch.setattr(files, "MAX_LISTED_RECORDINGS", request.param)


def read_emotion_results(table):
    return table.read().select("audio_filename", "text", "emotion_label", "confidence")


def expected(file_names):
    outcomes = [("fit", "calm", 1.0), ("short", "neutral", 0.0)]
    return [(name, *outcome) for name in file_names for outcome in outcomes]


def test_valid_files_are_appended_once(spark, workspace, segments, folder, target):
    args = (
        spark,
        workspace.table("segments", segments).name,
        folder,
        target.name,
        ALWAYS_CALM_MODEL,
    )
    first_run = run_audio_job(*args)
    second_run = run_audio_job(*args)
    assert_rows(read_emotion_results(target), expected(EDGE_CASE_FILENAMES))
    assert target.read().schema == schemas.EMOTIONS
    assert datetime.fromisoformat(target.read().first().processing_timestamp)
    assert (first_run.files_pending, first_run.files_done, first_run.rows_written) == (
        7,
        5,
        6,
    )
    assert (
        second_run.files_pending,
        second_run.files_done,
        second_run.rows_written,
    ) == (4, 2, 0)
    assert first_run.files == {
        "no audio": 2,
        "undecodable": 1,
        "no valid segment": 1,
        "written": 3,
    }
    assert +first_run.segments == {
        "Valid": 3,
        "Silent segment": 1,
        "Too short": 4,
        "Out of bounds": 4,
    }


@pytest.mark.usefixtures("few_or_many_files")
def test_partial_run_resumes_without_rescoring_saved_files(
    spark, segments, folder, target
):
    clips_scored = spark.sparkContext.accumulator(0)

    def model(clip):
        clips_scored.add(1)
        return [0.0, 90.0]

    args = spark, segments, folder, target.name, model
    partial_run = run_audio_job(*args, files_per_save=2, max_saves=1)
    assert (partial_run.files_done, partial_run.files_with_audio) == (2, 5)
    assert_rows(read_emotion_results(target), expected(EDGE_CASE_FILENAMES[:2]))
    run_audio_job(*args, files_per_save=2)
    assert_rows(read_emotion_results(target), expected(EDGE_CASE_FILENAMES))
    assert clips_scored.value == len(EDGE_CASE_FILENAMES)


@pytest.mark.usefixtures("few_or_many_files")
def test_processed_file_content_is_not_read(spark, segments, folder, target):
    target.append(create_df(spark, schemas.EMOTIONS, [(EDGE_CASE_FILENAMES[0],)]))
    Path(folder, EDGE_CASE_FILENAMES[0]).write_bytes(bytes(200_000))
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100000"}):
        with pytest.raises(Exception, match="exceeds the max length"):
            read_audio_folder(spark, folder).collect()
        assert (
            run_audio_job(
                spark, segments, folder, target.name, ALWAYS_CALM_MODEL
            ).rows_written
            == 4
        )


@pytest.mark.parametrize(
    "max_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_processed_files_are_not_decoded_with_large_backlog(
    spark, target, monkeypatch, max_bytes
):
    def decode(content):
        assert content != b"done"
        return decode_any(content)

    monkeypatch.setattr(files, "MAX_LISTED_RECORDINGS", files.MAX_LISTED_NAMES)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    files_df = spark.range(1_400).selectExpr(
        "string(id) AS audio_filename", "id % 2 = 0 AS done"
    )
    target.append(files_df.filter("done").select("audio_filename"))
    audio_df = files_df.selectExpr(
        "audio_filename file_name", "binary(if(done, 'done', '')) audio_bytes"
    )
    segments_df = files_df.selectExpr("audio_filename", "0 AS start", "1 AS end")
    settings = replace(DEFAULT_AUDIO, decode=decode)
    run = run_audio_job(
        spark, segments_df, audio_df, target.name, ALWAYS_CALM_MODEL, settings=settings
    )
    assert +run.files == {"undecodable": 700}


def test_single_segment_of_long_recording_emits_one_block(spark, monkeypatch):
    block_dfs = []

    def spy_cut_blocks(*args):
        block_dfs.append(cut_blocks(*args))
        return block_dfs[-1]

    monkeypatch.setattr(span_operators, "cut_blocks", spy_cut_blocks)
    audio_rows = [
        {
            "file_name": "a",
            "audio_bytes": sound.wav(sound.generate_noise(200, 8000), 8000),
        }
    ]
    spans_df = with_span(
        create_df(spark, schemas.SEGMENTS, [("a", "LEFT", "", 119.0, 121.0)])
    )
    recordings_df = create_df(spark, schemas.RECORDINGS, audio_rows)
    assert (
        extract_span_features(spans_df, recordings_df, SAMPLES, DEFAULT_AUDIO).count()
        == 1
    )
    assert_rows(block_dfs[0].select("block_index"), [(3,)])


@pytest.mark.parametrize("broken", [lambda clip: 1 / 0, lambda clip: [np.nan]])
def test_table_is_unchanged_when_all_scoring_fails(
    spark, segments, folder, target, broken
):
    target.append(create_df(spark, schemas.EMOTIONS, [("old",)]))
    with pytest.raises(ModelUnavailable, match="scores nothing"):
        run_audio_job(spark, segments, folder, target.name, broken, clear=True)
    assert_rows(read_emotion_results(target), [("old", None, None, None)])


def test_table_with_start_end_columns_keeps_schema_and_segments(
    spark, segments, folder, target
):
    existing_rows = [
        ("old", "LEFT", "yes", float(start), start + 1.0) for start in (0, 1, 2, 2)
    ]
    renames = {"start_sec": "start", "end_sec": "end"}
    legacy_df = create_df(spark, schemas.EMOTIONS, existing_rows).withColumnsRenamed(
        renames
    )
    target.append(legacy_df)
    run_audio_job(spark, segments, folder, target.name, ALWAYS_CALM_MODEL)
    emotion_upkeep.deduplicate_emotions(spark, target.name)
    assert target.read().schema == legacy_df.schema
    expected_times = [
        (0.0, 1.0),
        (1.0, 2.0),
        (2.0, 3.0),
        *[(0.0, 2.0), (2.0, 2.5)] * len(EDGE_CASE_FILENAMES),
    ]
    assert_rows(target.read().select("start", "end"), expected_times)


def test_ambiguous_time_columns_raise_without_modifying_table(spark, target):
    target.append(spark.sql("SELECT 1.0F AS start, float(null) AS start_sec"))
    with pytest.raises(SchemaMismatchError, match="both start_sec and start"):
        emotion_upkeep.deduplicate_emotions(spark, target.name)
    assert_rows(target.read(), [(1.0, None)])


def test_model_load_error_fails_job_without_clearing_table(
    spark, segments, folder, target
):
    target.append(create_df(spark, schemas.EMOTIONS, [("old",)]))
    model = OnnxEmotionModel(f"{folder}/absent.onnx")
    with pytest.raises(PythonException, match="absent.onnx"):
        run_audio_job(spark, segments, folder, target.name, model, clear=True)
    assert_rows(read_emotion_results(target), [("old", None, None, None)])


def test_unavailable_model_marks_no_files_processed(spark, segments, folder, target):
    def model(clip):
        raise ModelUnavailable("no device")

    with pytest.raises(PythonException, match="no device"):
        run_audio_job(spark, segments, folder, target.name, model)
    assert target.read().isEmpty()


def test_worker_crashes_do_not_drop_or_duplicate_rows(spark, segments, folder, target):
    run = run_audio_job(
        spark,
        segments,
        folder,
        target.name,
        crash_on_first_attempt(ALWAYS_CALM_MODEL.load()),
    )
    assert_rows(read_emotion_results(target), expected(EDGE_CASE_FILENAMES))
    assert run.rows_written == 6


def test_clear_with_empty_input_truncates_table(spark, segments, folder, target):
    target.append(create_df(spark, schemas.EMOTIONS, [("old",)]))
    run_audio_job(
        spark, segments.limit(0), folder, target.name, ALWAYS_CALM_MODEL, clear=True
    )
    assert target.read().isEmpty()


def test_file_filter_limits_run_and_rejects_clear(spark, segments, folder, target):
    args = spark, segments, folder, target.name, ALWAYS_CALM_MODEL
    selected_files_df = spark.sql("SELECT 'plain' AS file_name")
    run_audio_job(*args, only=selected_files_df)
    with pytest.raises(ValueError, match="all other files"):
        run_audio_job(*args, only=selected_files_df, clear=True)
    assert_rows(read_emotion_results(target), expected(["plain"]))


def test_scoring_failure_affects_only_its_segment(spark, workspace, folder, target):
    def model(clip):
        return [0.0, 90.0 / (len(clip) != 16000)]

    rows = [
        ("plain", None, text, 0.0, end)
        for text, end in [("a", 1.0), ("b", 2.0), ("c", 0.5)]
    ]
    segments_df = create_df(spark, schemas.SEGMENTS, rows)
    audit = workspace.table("audit")
    run_audio_job(spark, segments_df, folder, target.name, model, audit=audit.name)
    outcomes = [("a", "neutral", 0.0), ("b", "calm", 1.0), ("c", "neutral", 0.0)]
    assert_rows(read_emotion_results(target).drop("audio_filename"), outcomes)
    reasons_df = audit.read().selectExpr("text", "reason", "split(error, ':')[0]")
    assert_rows(
        reasons_df, [("a", "Valid", "ZeroDivisionError"), ("c", "Too short", None)]
    )


def test_custom_settings_allow_other_codecs_and_short_segments(
    spark, segments, folder, target
):
    settings = replace(DEFAULT_AUDIO, decode=decode_any, min_samples=8000)
    run_audio_job(
        spark, segments, folder, target.name, ALWAYS_CALM_MODEL, settings=settings
    )
    expected_rows = [
        (name, text, "calm", 1.0)
        for name in [*EDGE_CASE_FILENAMES, "mu-law"]
        for text in ("fit", "short")
    ]
    assert_rows(read_emotion_results(target), expected_rows)


def test_max_text_truncates_stored_text(spark, segments, folder, target):
    settings = replace(DEFAULT_AUDIO, max_text=4)
    run_audio_job(
        spark, segments, folder, target.name, ALWAYS_CALM_MODEL, settings=settings
    )
    assert_rows(
        target.read().select("text"), [("fit",), ("shor",)] * len(EDGE_CASE_FILENAMES)
    )


def test_duplicate_recording_names_are_rejected(spark, segments, folder, target):
    audio_df = read_audio_folder(spark, folder)
    with pytest.raises(ValueError, match="share the name"):
        run_audio_job(
            spark, segments, audio_df.union(audio_df), target.name, ALWAYS_CALM_MODEL
        )


def test_extracts_exact_samples_from_speaker_channel(spark):
    frames = sound.generate_noise(31, n_channels=2)
    audio_rows = [{"file_name": "a", "audio_bytes": sound.wav(frames)}]
    channel_by_speaker = {
        "LEFT": 0,
        "left": 0,
        "LEFT ": 1,
        "RIGHT": 1,
        "PROVIDER": 1,
        None: 1,
    }
    segment_rows = [
        ("a", speaker, "", float(np.float32(29.96)), 30.5)
        for speaker in channel_by_speaker
    ]
    spans_df = with_span(create_df(spark, schemas.SEGMENTS, segment_rows))
    actual_df = extract_span_features(
        spans_df,
        create_df(spark, schemas.RECORDINGS, audio_rows),
        SAMPLES,
        DEFAULT_AUDIO,
    )
    clip = frames[479359:488000]
    assert_rows(
        actual_df.select("speaker", "samples"),
        [
            (speaker, clip[:, channel].tolist())
            for speaker, channel in channel_by_speaker.items()
        ],
    )


def test_ingest_catalogues_and_quarantines(spark, workspace, folder):
    catalogue = workspace.table("catalogue")
    quarantine = workspace.table("quarantine")
    Path(folder, "_x.wav").write_bytes(sound.wav(sound.generate_noise(1)))
    ingest_audio(spark, folder, catalogue.name, quarantine.name)
    assert_rows(
        catalogue.read(),
        [(name, "ok", 8000, 2, 24000, 3.0) for name in EDGE_CASE_FILENAMES]
        + [
            ("silent", "ok", 16000, 1, 48000, 3.0),
            ("mu-law", "undecodable", *[None] * 4),
        ],
    )
    expected_reasons = [
        ("mu-law", "format tag 7 with 8 bits per sample"),
        ("_x.wav", HIDDEN_FILE_REASON),
    ]
    assert_rows(quarantine.read(), expected_reasons)


@pytest.mark.parametrize(
    "upkeep", [emotion_upkeep.append_late_segments, emotion_upkeep.redo_failed_files]
)
def test_repairs_backfill_missing_segments_idempotently(
    spark, segments, folder, target, upkeep
):
    existing_rows = [
        (name, "LEFT", "short", 2.0, 2.5, "neutral", 0.0)
        for name in ("plain", "missing")
    ]
    target.append(create_df(spark, schemas.EMOTIONS, existing_rows))
    for _ in range(2):
        upkeep(spark, segments, folder, target.name, ALWAYS_CALM_MODEL)
        assert_rows(
            read_emotion_results(target),
            [*expected(["plain"]), ("missing", "short", "neutral", 0.0)],
        )


def test_load_scores_is_idempotent(spark, sample_dir, target):
    dataset, counts = Dataset(spark, sample_dir), []
    for _ in range(2):
        emotion_upkeep.load_scores(
            spark, dataset.audio_segments(), dataset.segment_scores(), target.name
        )
        counts.append(target.read().count())
    assert counts[0] == counts[1] > 0
