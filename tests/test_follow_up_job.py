"""Tests that the follow-up job recovers from outages of either model. All calls are synthetic."""

from functools import partial

import pytest

from callsight import schemas
from callsight.models.loading import ModelUnavailable
from callsight.plans.follow_up_job import run_follow_up_job
from tests import sound
from tests.support import assert_rows, create_df


def test_resumes_after_model_outages_without_reprocessing_saved_calls(spark, workspace):
    acoustic_invocations = spark.sparkContext.accumulator(0)
    text_invocations = spark.sparkContext.accumulator(0)

    def fake_acoustic_model(clip):
        acoustic_invocations.add(1)
        return [90.0, 0.0]

    def fake_text_model(prompt):
        text_invocations.add(1)
        return '{"issue_resolved": false}'

    def unavailable_model(model_input):
        raise ConnectionError

    segments_df = create_df(
        spark, schemas.SEGMENTS, [(name, "RIGHT", "hi", 0.0, 1.0) for name in "ab"]
    )
    audio_rows = [
        {"file_name": name, "audio_bytes": sound.wav(sound.generate_noise(1))}
        for name in "ab"
    ]
    tables = {
        name: workspace.table(name)
        for name in ("emotion", "insight", "worklist", "ledger")
    }
    run_job = partial(
        run_follow_up_job,
        spark,
        audio_segments=segments_df,
        audio=create_df(spark, schemas.RECORDINGS, audio_rows),
        transcript_segments=segments_df,
        registry=create_df(spark, schemas.REGISTRY, []),
        acoustic_model=fake_acoustic_model,
        text_model=fake_text_model,
        files_per_save=1,
        **{f"{name}_table": table.name for name, table in tables.items()},
    )
    assert run_job(max_audio_saves=1).text is None
    with pytest.raises(ModelUnavailable):
        run_job(acoustic_model=unavailable_model)
    assert run_job(max_text_saves=1).calls_listed is None
    with pytest.raises(ModelUnavailable):
        run_job(text_model=unavailable_model)
    assert run_job().text.calls_analysed == 1

    assert (acoustic_invocations.value, text_invocations.value) == (2, 2)
    assert_rows(
        tables["worklist"].read().select("file_name", "priority"),
        [("a", 2.0), ("b", 2.0)],
    )
    ledger_keys = [
        "file written",
        "segment Valid",
        "segment appended",
        "call appended",
        "call listed",
    ]
    assert_rows(
        tables["ledger"].read().filter("n_items > 0"),
        [(*key.split(), 2) for key in ledger_keys],
    )
