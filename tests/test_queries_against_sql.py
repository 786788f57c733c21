"""Tests that every query expressible in SQL matches its reference SQL run on DuckDB."""

import pytest

from callsight.queries import (
    audio,
    audio_sql,
    emotion_jobs,
    insight_jobs,
    insight_jobs_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support import assert_same_table, create_duckdb_connection

SQL_BY_QUERY = {
    audio.pending_audio_files: audio_sql.PENDING_AUDIO_FILES,
    audio.emotion_from_logits: audio_sql.EMOTION_FROM_LOGITS,
    emotion_jobs.emotion_load_scores: audio_sql.EMOTION_LOAD_SCORES,
    emotion_jobs.emotion_deduplicate: audio_sql.EMOTION_DEDUPLICATE,
    text.call_transcripts: text_sql.CALL_TRANSCRIPTS,
    text.transcripts_with_text_limit: text_sql.TRANSCRIPTS_WITH_TEXT_LIMIT,
    text.transcript_windows: text_sql.TRANSCRIPT_WINDOWS,
    text.emotion_annotated_transcripts: text_sql.EMOTION_ANNOTATED_TRANSCRIPTS,
    text.call_prompts: text_sql.CALL_PROMPTS,
    text.keyword_model_answers: text_sql.KEYWORD_MODEL_ANSWERS,
    text.window_insights: text_sql.WINDOW_INSIGHTS,
    text.insight_parse: text_sql.INSIGHT_PARSE,
    text.insight_parse_tolerant: text_sql.INSIGHT_PARSE_TOLERANT,
    text.billing_segments: text_sql.BILLING_SEGMENTS,
    text.segment_validation: text_sql.SEGMENT_VALIDATION,
    insight_jobs.call_insight_job: insight_jobs_sql.CALL_INSIGHT_JOB,
    insight_jobs.call_insight_incremental: insight_jobs_sql.CALL_INSIGHT_INCREMENTAL,
    insight_jobs.call_insight_rebuild: insight_jobs_sql.CALL_INSIGHT_REBUILD,
    insight_jobs.registry_merge: insight_jobs_sql.REGISTRY_MERGE,
    insight_jobs.insight_billing_upgrade: insight_jobs_sql.INSIGHT_BILLING_UPGRADE,
    insight_jobs.insight_load_responses: insight_jobs_sql.INSIGHT_LOAD_RESPONSES,
    insight_jobs.insight_deduplicate: insight_jobs_sql.INSIGHT_DEDUPLICATE,
    insight_jobs.insight_reparse_repair: insight_jobs_sql.INSIGHT_REPARSE_REPAIR,
    insight_jobs.insight_reprocess_batches: insight_jobs_sql.INSIGHT_REPROCESS_BATCHES,
    insight_jobs.insight_reask: insight_jobs_sql.INSIGHT_REASK,
    reports.call_distress: reports_sql.CALL_DISTRESS,
    reports.call_findings: reports_sql.CALL_FINDINGS,
    reports.call_overview: reports_sql.CALL_OVERVIEW,
    reports.follow_up_top: reports_sql.FOLLOW_UP_TOP,
    reports.follow_up_accuracy: reports_sql.FOLLOW_UP_ACCURACY,
    reports.provider_follow_up_queue: reports_sql.PROVIDER_FOLLOW_UP_QUEUE,
    reports.provider_scorecard: reports_sql.PROVIDER_SCORECARD,
    reports.daily_sentiment_trend: reports_sql.DAILY_SENTIMENT_TREND,
    reports.topic_outcomes: reports_sql.TOPIC_OUTCOMES,
    reports.billing_call_outcomes: reports_sql.BILLING_CALL_OUTCOMES,
    reports.voice_text_agreement: reports_sql.VOICE_TEXT_AGREEMENT,
    reports.emotion_transitions: reports_sql.EMOTION_TRANSITIONS,
    reports.distress_episodes: reports_sql.DISTRESS_EPISODES,
    reports.patient_emotion_shift: reports_sql.PATIENT_EMOTION_SHIFT,
    reports.call_talk_time: reports_sql.CALL_TALK_TIME,
    reports.topic_variant_groups: reports_sql.TOPIC_VARIANT_GROUPS,
    reports.unresolved_phrases_approx: reports_sql.UNRESOLVED_PHRASES,
    reports.distress_words: reports_sql.DISTRESS_WORDS,
    reports.answer_consistency: reports_sql.ANSWER_CONSISTENCY,
    reports.response_failure_report: reports_sql.RESPONSE_FAILURE_REPORT,
    reports.call_coverage: reports_sql.CALL_COVERAGE,
    models.emotion_label_drift: models_sql.EMOTION_LABEL_DRIFT,
    models.emotion_model_comparison: models_sql.EMOTION_MODEL_COMPARISON,
    models.emotion_model_accuracy: models_sql.EMOTION_MODEL_ACCURACY,
    models.confidence_calibration: models_sql.CONFIDENCE_CALIBRATION,
    models.review_sample: models_sql.REVIEW_SAMPLE,
    streams.stream_emotion_hourly: streams_sql.HOURLY_EMOTIONS,
    streams.stream_call_insight: streams_sql.CURRENT_INSIGHTS,
    streams.stream_insight_responses: streams_sql.LATEST_RESPONSES,
    streams.stream_registry_merge: streams_sql.LATEST_REGISTRY_MERGE,
    streams.stream_call_completion: streams_sql.CALL_BURSTS,
    streams.stream_follow_up_alerts: streams_sql.FOLLOW_UP_ALERTS,
}

ORDERED_WITHIN_CALLS = [
    text.call_transcripts,
    text.transcripts_with_text_limit,
    text.transcript_windows,
    text.emotion_annotated_transcripts,
    reports.emotion_transitions,
    reports.distress_episodes,
    reports.patient_emotion_shift,
    reports.call_talk_time,
    reports.follow_up_accuracy,
    streams.stream_follow_up_alerts,
]


def assert_query_matches_sql(spark, query, folder):
    expected = (
        create_duckdb_connection(folder).sql(SQL_BY_QUERY[query]).to_arrow_table()
    )
    assert_same_table(query(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_dataset(spark, sample_dir, query):
    assert_query_matches_sql(spark, query, sample_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_malformed_and_skewed_data(spark, rough_dir, query):
    assert_query_matches_sql(spark, query, rough_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(spark, query, empty_dir)


@pytest.mark.usefixtures("small_calls_are_hot")
@pytest.mark.parametrize("query", ORDERED_WITHIN_CALLS)
def test_matches_sql_when_hot_keys_are_split(spark, rough_dir, query):
    assert_query_matches_sql(spark, query, rough_dir)
