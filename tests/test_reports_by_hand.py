"""Tests for reports against hand-computed results on small synthetic inputs."""

import math

from callsight import schemas
from callsight.models.keywords import KeywordModel
from callsight.operators.asking import analyze_windows
from callsight.reports.follow_up import ranking_accuracy
from callsight.reports.operations import answer_consistency
from callsight.reports.wording import distress_words
from tests.support import assert_rows, create_df


def test_window_analysis_uses_lines_starting_in_each_window(spark):
    model = KeywordModel(
        {"good": ("sentiment", "positive"), "sore": ("sentiment", "negative")}
    )
    utterances = [
        ("LEFT", "good"),
        ("RIGHT", "sore sore"),
        ("RIGHT", None),
        ("RIGHT", "good"),
    ]
    rows = [
        ("a", speaker, text, float(start))
        for start, (speaker, text) in enumerate(utterances)
    ]
    actual = analyze_windows(
        create_df(spark, schemas.SEGMENTS, rows), model, window_chars=12
    )
    assert_rows(
        actual.select(
            "window_index", "n_lines", "overall_sentiment", "provider_sentiment"
        ),
        [(0, 2, "negative", "positive"), (2, 1, "positive", "neutral")],
    )


def test_words_from_distressed_patients_have_high_log_odds(spark):
    utterances = [
        ("RIGHT", "Pain, pain!", "sad", 0.9),
        ("RIGHT", "pain today", "angry", 0.5),
        ("right", "today", "calm", 0.7),
        ("RIGHT", "pain", "neutral", 0.0),
        ("LEFT", "pain", "calm", 0.9),
    ]
    rows = [
        ("a", speaker, text, 0.0, 1.0, *prediction)
        for speaker, text, *prediction in utterances
    ]
    pain_log_odds = math.log((2.5 / 0.5) / (0.5 / 1.5))
    today_log_odds = math.log((1.5 / 1.5) / (1.5 / 0.5))
    assert_rows(
        distress_words(create_df(spark, schemas.EMOTIONS, rows)),
        [
            ("pain", 2, 0, pain_log_odds, pain_log_odds / math.sqrt(76 / 15)),
            ("today", 1, 1, today_log_odds, today_log_odds / 2),
        ],
    )


def test_answer_consistency_compares_only_distinct_responses_per_call(spark):
    cases = [
        (1, "a", '{"call_topic": "Lab  results", "billing": true}'),
        (2, "a", '{"call_topic": "lab results ", "billing": false}'),
        (3, "b", '{"call_topic": "refill", "billing": true}'),
        (4, "b", '{"call_topic": "portal"}'),
        *[(5, "c", '{"call_topic": "refill"}')] * 2,
    ]
    rows = [
        (response_id, file_name, None, text) for response_id, file_name, text in cases
    ]
    responses = create_df(spark, schemas.RESPONSES, rows)
    expected = [("call_topic", 2, 1, 0.5), ("billing_mentioned", 1, 0, 0.0)]
    assert_rows(answer_consistency(responses), expected)


def test_combined_ranking_can_outperform_audio_or_text_alone(spark):
    calls = spark.sql(
        """SELECT *, true AS has_audio, true AS has_text, distress + int(NOT resolved) AS priority
        FROM VALUES ('a', 0.9D, true, true), ('b', 0.1D, false, true), ('c', 0.5D, true, false)
        AS t(file_name, distress, resolved, needed_follow_up)"""
    )
    reviews = calls.select("file_name", "needed_follow_up")
    actual = ranking_accuracy(calls.drop("needed_follow_up"), reviews).filter(
        "workload_pct = 40"
    )
    assert_rows(
        actual.drop("workload_pct"),
        [
            ("audio", 2, 1, 0.5, 0.5, 0.5),
            ("text", 2, 2, 1.0, 1.0, 0.75),
            ("combined", 2, 2, 1.0, 1.0, 1.0),
        ],
    )
