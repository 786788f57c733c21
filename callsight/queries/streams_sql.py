"""DuckDB SQL for the final results of the queries in ``streams`` after all input is processed."""

from callsight.queries.audio_sql import DECODED_SCORES
from callsight.queries.insight_jobs_sql import (
    ALL_FIELDS,
    LATEST_USABLE_RESPONSES,
    merge_metadata_sql,
)
from callsight.queries.text_sql import (
    CALL_TRANSCRIPTS,
    INSIGHT_PARSE_TOLERANT,
    KEYWORD_MODEL_ANSWERS,
)

HOURLY_EMOTIONS = f"""
SELECT date_trunc('hour', scored_at) AS hour_start, emotion_label, count(*) AS n_segments,
    count(*) FILTER (failed) AS n_failed, avg(confidence) FILTER (NOT failed) AS mean_confidence
FROM ({DECODED_SCORES}) WHERE scored_at IS NOT NULL GROUP BY ALL"""

CURRENT_INSIGHTS = f"""
SELECT file_name, n_lines, {ALL_FIELDS}
FROM ({KEYWORD_MODEL_ANSWERS}) JOIN ({CALL_TRANSCRIPTS}) ON audio_filename = file_name"""

LATEST_RESPONSES = f"""
SELECT file_name, response_id, n_answers, {ALL_FIELDS}
FROM ({LATEST_USABLE_RESPONSES}) JOIN (
    SELECT file_name, count(DISTINCT response_id) AS n_answers FROM model_responses GROUP BY ALL
) USING (file_name)"""

LATEST_REGISTRY_MERGE = merge_metadata_sql(
    "FROM insight_history",
    """SELECT file_name, call_ts::DATE AS call_date, op_id AS provider_id FROM call_registry
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY registered_at DESC NULLS LAST,
        call_ts DESC NULLS LAST, op_id DESC NULLS LAST) = 1""",
)

CALL_BURSTS = """
SELECT audio_filename, min(created_at) AS first_created, max(created_at) AS last_created,
    count(*) AS n_segments, burst > 0 AS reopened
FROM (
    SELECT *, count(*) FILTER (created_at > earlier + INTERVAL 30 MINUTES)
        OVER (PARTITION BY audio_filename ORDER BY created_at) AS burst
    FROM (
        SELECT *, lag(created_at) OVER (PARTITION BY audio_filename ORDER BY created_at) AS earlier
        FROM transcript_segments WHERE audio_filename IS NOT NULL AND created_at IS NOT NULL
    )
) GROUP BY audio_filename, burst"""

FOLLOW_UP_ALERTS = f"""
SELECT response_id, file_name, count(*) AS n_distress, min(scored_at) AS first_scored_at
FROM ({INSIGHT_PARSE_TOLERANT})
JOIN (SELECT DISTINCT response_id, responded_at FROM model_responses) USING (response_id)
JOIN ({DECODED_SCORES}) ON audio_filename = file_name
    AND scored_at BETWEEN responded_at - INTERVAL 24 HOURS AND responded_at + INTERVAL 24 HOURS
WHERE trim(lower(issue_resolved), ' ') IN ('false', 'no', 'unresolved')
    AND upper(speaker) = 'RIGHT' AND emotion_label IN ('angry', 'upset', 'fearful', 'sad')
GROUP BY ALL"""
