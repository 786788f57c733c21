"""Tests that streams give consistent results for late, duplicate and replayed synthetic input."""

from datetime import datetime, timedelta

import pytest

from callsight import schemas
from callsight.models.keywords import KeywordModel
from callsight.session import session_settings
from callsight.sources.audio_folder import stream_file_names
from callsight.streaming.alerts import raise_follow_up_alerts
from callsight.streaming.batches import Schedule
from callsight.streaming.completion import track_call_completion
from callsight.streaming.emotions import (
    count_emotions_hourly,
    score_audio_from_notifications,
)
from callsight.streaming.insights import (
    analyze_arriving_segments,
    load_arriving_responses,
    merge_arriving_registry,
)
from callsight.streaming.targets import compact, current
from tests import sound
from tests.support import assert_rows, get_file_mtimes, create_df

# Start of the one-hour daylight saving time gap in the session time zone set below.
START = datetime(2025, 3, 9, 2)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)
ANGRY, CALM = [90.0, 0.0], [0.0, 90.0]


class CrashingSchedule(Schedule):
    """Forces a replay by failing between each batch's write and its commit, then restarting."""

    def start(self, rows, write, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

        with pytest.raises(Exception, match="lost before the commit"):
            super().start(rows, write_and_crash, mode).awaitTermination()
        return super().start(rows, write, mode)


@pytest.fixture(autouse=True)
def foreign_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture
def schedule(workspace):
    return CrashingSchedule(workspace.path("checkpoint"))


@pytest.fixture
def target(workspace):
    return workspace.table("target")


@pytest.fixture
def log(workspace):
    return workspace.table("log").name


@pytest.fixture
def arrive(spark, workspace):
    """Return a helper that appends rows to a per-schema directory and reads it as a stream."""

    def append_and_read_stream(schema, rows):
        source_dir = workspace.path(schema.names[0])
        create_df(spark, schema, rows).write.mode("append").parquet(source_dir)
        return spark.readStream.schema(schema).parquet(source_dir)

    return append_and_read_stream


def score(logits, scored_at, speaker="right"):
    return {
        "audio_filename": "a",
        "speaker": speaker,
        "scored_at": scored_at,
        "logits": logits,
    }


def read_current_table(target):
    return current(target.spark, target.name)


def test_new_audio_files_are_scored_exactly_once(spark, tmp_path, target, schedule):
    names = ["a [1].wav", "b.wav"]
    segments_df = create_df(
        spark, schemas.SEGMENTS, [(name, "LEFT", "", 0.0, 1.0) for name in names] * 2
    )
    for name in names:
        (tmp_path / name).write_bytes(sound.wav(sound.generate_noise(1)))
        (tmp_path / f"junk beside {name}").write_bytes(b"junk")
        inputs = stream_file_names(spark, str(tmp_path)), segments_df, str(tmp_path)
        score_audio_from_notifications(
            *inputs, target.name, lambda _: CALM, schedule
        ).awaitTermination()
    result_df = target.read().select("audio_filename", "emotion_label")
    assert_rows(result_df, [(name, "calm") for name in names] * 2)


def test_late_scores_update_their_hourly_window(arrive, target, schedule):
    batches = [
        [score(CALM, START), score(None, START + 30 * DAY), score(CALM, None)],
        [score([0.0, 1e-9], START + 60 * MINUTE - INSTANT)],
    ]
    for rows in batches:
        scores_df = arrive(schemas.SCORES, rows)
        count_emotions_hourly(scores_df, target.name, schedule).awaitTermination()
    expected = [(START, "calm", 2, 0, 0.75), (START + 30 * DAY, "neutral", 1, 1, None)]
    assert_rows(target.read(), expected)


def test_state_partition_count_is_scoped_to_the_query(spark, workspace, arrive, target):
    schedule = Schedule(workspace.path("checkpoint"), state_partitions=3)
    scores_df = arrive(schemas.SCORES, [score(CALM, START)])
    query = count_emotions_hourly(scores_df, target.name, schedule)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_only_calls_with_new_segments_are_reanalyzed(
    spark, arrive, target, log, schedule
):
    keyword_model = KeywordModel(
        {"pending": ("resolution", "false"), "sorted": ("resolution", "true")}
    )
    invocation_count = spark.sparkContext.accumulator(0)

    def model(prompt):
        invocation_count.add(1)
        return keyword_model.load()(prompt)

    duplicate = ("b", "LEFT", "sorted", 5.0)
    batches = [
        [("a", "LEFT", "sorted", 5.0), duplicate, ("c",), (None, "LEFT", "x")],
        [("a", "LEFT", "pending", 1.0), ("b", "LEFT", "pending", 9.0), duplicate],
    ]
    for rows in batches:
        segments_df = arrive(schemas.SEGMENTS, rows)
        analyze_arriving_segments(
            segments_df, target.name, log, model, schedule
        ).awaitTermination()
    result_df = read_current_table(target).select(
        "file_name", "n_lines", "issue_resolved"
    )
    assert_rows(result_df, [("a", 2, "true"), ("b", 3, "false"), ("c", 0, "unknown")])
    assert invocation_count.value == 2 * (3 + 2)


def test_stale_and_duplicate_responses_do_not_overwrite_latest(
    workspace, arrive, target, schedule
):
    latest = (1, "a", START, '{"call_topic": "new"}')
    batches = [
        [latest, (2, "a", START + DAY, "no"), (3, "b", START, None)],
        [latest, (2, "a", START + DAY, "no"), (4, "a", None, '{"call_topic": "old"}')],
    ]
    quarantine = workspace.table("quarantine")
    for rows in batches:
        responses_df = arrive(schemas.RESPONSES, rows)
        load_arriving_responses(
            responses_df, target.name, quarantine.name, schedule
        ).awaitTermination()
    assert_rows(
        read_current_table(target).select("response_id", "n_answers", "call_topic"),
        [(1, 3, "new")],
    )
    assert_rows(quarantine.read().select("response_id"), [(2,), (3,)])


def test_stale_registry_row_does_not_overwrite_newer_row(
    spark, arrive, target, schedule
):
    stale = [
        {"file_name": name, "provider_id": "stale"} for name in ("a", "a", "b", None)
    ]
    target.append(create_df(spark, schemas.INSIGHTS, stale))
    initial = [
        (name, START, op, 1, START)
        for name, op in [("a", "new"), ("b", "one"), (None, "x")]
    ]
    older = [("a", START, "old", 1, START - DAY), ("a", START, "undated")]
    for rows in [initial, [*older, ("b", None, None, 1, START + DAY)]]:
        registry_df = arrive(schemas.REGISTRY, rows)
        merge_arriving_registry(registry_df, target.name, schedule).awaitTermination()
    result_df = read_current_table(target).select("file_name", "provider_id")
    assert_rows(result_df, [("a", "new"), ("a", "new"), ("b", None), (None, "stale")])


def test_single_row_update_does_not_rewrite_large_target(
    spark, workspace, arrive, target
):
    target.append(
        spark.range(100_000).selectExpr("string(id) file_name", "uuid() provider_id")
    )
    before = get_file_mtimes(workspace)
    schedule = Schedule(workspace.path("checkpoint"))
    registry_df = arrive(schemas.REGISTRY, [("7", START, "new", 1, START)])
    merge_arriving_registry(registry_df, target.name, schedule).awaitTermination()
    after = get_file_mtimes(workspace)
    assert before.items() <= after.items()
    assert sum(path.stat().st_size for path in after.keys() - before.keys()) < 10_000

    expected = [("7", "new", START.date())]
    assert_rows(
        spark.table(f"{target.name}_current").filter("provider_id = 'new'"), expected
    )
    assert compact(spark, target.name) == 100_000
    assert_rows(target.read().filter("provider_id = 'new'"), expected)
    assert target.sibling("changes").read().isEmpty()


def test_late_segment_merges_two_session_windows(arrive, target, schedule):
    second_ts = START + 60 * MINUTE
    third_ts = START + 90 * MINUTE + INSTANT
    expected_by_batch = {
        (START, second_ts, third_ts): [
            (START, START, 1, False),
            (second_ts, second_ts, 1, True),
        ],
        (START + 30 * MINUTE, START, None): [(START, second_ts, 4, False)],
    }
    for timestamps, sessions in expected_by_batch.items():
        rows = [{"audio_filename": "a", "created_at": ts} for ts in timestamps]
        segments_df = arrive(schemas.SEGMENTS, rows)
        track_call_completion(segments_df, target.name, schedule).awaitTermination()
        result_df = read_current_table(target).drop("audio_filename", "batch_id")
        assert_rows(result_df, [*sessions, (third_ts, third_ts, 1, True)])
        assert compact(target.spark, target.name) == len(sessions) + 1


def test_alert_counts_distress_scores_within_one_day_of_response(
    arrive, target, log, schedule
):
    unresolved = (1, "a", START, '{"issue_resolved": " No "}')
    non_alerting = [
        (2, "a", START, '{"issue_resolved": true}'),
        (3, "b", START, unresolved[3]),
    ]
    ignored = [score(CALM, START), score(ANGRY, START, "LEFT"), score(ANGRY, None)]
    batches = [
        (
            [score(ANGRY, START + DAY), score(ANGRY, START + DAY + INSTANT), *ignored],
            non_alerting,
        ),
        ([score(ANGRY, START - DAY - INSTANT)], [unresolved]),
        ([score(ANGRY, START - DAY)] * 2, [unresolved]),
    ]
    for scores, responses in batches:
        streams = arrive(schemas.SCORES, scores), arrive(schemas.RESPONSES, responses)
        raise_follow_up_alerts(*streams, target.name, log, schedule).awaitTermination()
    assert_rows(read_current_table(target), [(1, "a", 3, START - DAY)])
