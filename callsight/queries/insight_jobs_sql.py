"""DuckDB SQL for the queries in ``insight_jobs``."""

from callsight.queries.text_sql import (
    CALL_PROMPTS,
    CORE_JSON_FIELDS,
    INSIGHT_PARSE_TOLERANT,
    KEYWORD_MODEL_ANSWERS,
    extract_first_json_sql,
    extract_tolerant_json_sql,
)

CORE_FIELDS = "overall_sentiment, provider_sentiment, patient_sentiment, call_topic, issue_resolved"
ALL_FIELDS = f"{CORE_FIELDS}, billing_mentioned"

CONSISTENT_METADATA = """
SELECT * FROM (
    SELECT DISTINCT file_name, call_ts::DATE AS call_date, op_id AS provider_id FROM call_registry
) WHERE file_name IS NOT NULL QUALIFY count(*) OVER (PARTITION BY file_name) = 1"""


def merge_metadata_sql(target_sql: str, metadata_sql: str = CONSISTENT_METADATA) -> str:
    """Build SQL that replaces the target's call date and provider with metadata joined on ``file_name``."""
    return f"""
    SELECT t.* REPLACE (
        if(m.file_name IS NULL, t.call_date, m.call_date) AS call_date,
        if(m.file_name IS NULL, t.provider_id, m.provider_id) AS provider_id)
    FROM ({target_sql}) t LEFT JOIN ({metadata_sql}) m ON m.file_name = t.file_name"""


def _with_billing(billing_expr: str) -> str:
    return f"""
    SELECT file_name, {CORE_FIELDS}, {billing_expr} AS billing_mentioned, raw_llm_response, call_date,
        provider_id
    FROM insight_history"""


def _upsert_sql(source_sql: str) -> str:
    return f"""
    WITH answers AS ({source_sql}), old AS ({_with_billing("NULL::VARCHAR")})
    SELECT * FROM old ANTI JOIN answers USING (file_name)
    UNION ALL
    SELECT answers.*, call_date, provider_id FROM answers LEFT JOIN old USING (file_name)"""


REGISTRY_MERGE = merge_metadata_sql("FROM insight_history")

CALL_INSIGHT_REBUILD = f"""
SELECT * FROM ({KEYWORD_MODEL_ANSWERS}) LEFT JOIN ({CONSISTENT_METADATA}) USING (file_name)"""

CALL_INSIGHT_JOB = f"{merge_metadata_sql(_with_billing('NULL::VARCHAR'))} UNION ALL {CALL_INSIGHT_REBUILD}"

CALL_INSIGHT_INCREMENTAL = f"""
SELECT * FROM ({CALL_INSIGHT_REBUILD}) ANTI JOIN insight_history USING (file_name)
WHERE file_name IS NOT NULL"""

INSIGHT_BILLING_UPGRADE = _with_billing(
    f"({extract_first_json_sql('raw_llm_response')}) ->> 'billing'"
)

LATEST_USABLE_RESPONSES = f"""
SELECT * FROM ({INSIGHT_PARSE_TOLERANT})
JOIN (SELECT DISTINCT response_id, responded_at, response_text FROM model_responses)
    USING (response_id)
WHERE file_name IS NOT NULL AND coalesce({ALL_FIELDS}) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY responded_at DESC NULLS LAST, response_id DESC) = 1"""

INSIGHT_LOAD_RESPONSES = _upsert_sql(
    f"SELECT file_name, {ALL_FIELDS}, response_text FROM ({LATEST_USABLE_RESPONSES})"
)

INSIGHT_DEDUPLICATE = f"""
SELECT * FROM insight_history WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY list_count([{CORE_FIELDS}]) DESC,
    raw_llm_response, call_date, provider_id, {CORE_FIELDS}) = 1"""

INSIGHT_REPARSE_REPAIR = f"""
SELECT file_name, {CORE_JSON_FIELDS}, coalesce({CORE_FIELDS}) IS NOT NULL AS repaired
FROM (
    SELECT file_name, {extract_tolerant_json_sql("raw_llm_response")} AS object
    FROM insight_history WHERE coalesce({CORE_FIELDS}) IS NULL
)"""

INSIGHT_REPROCESS_BATCHES = f"""
SELECT calls.file_name, count(h.file_name) AS n_attempts,
    (row_number() OVER (ORDER BY calls.file_name) - 1) // 10 AS batch_index
FROM (SELECT DISTINCT audio_filename AS file_name FROM transcript_segments) calls
LEFT JOIN insight_history h ON h.file_name = calls.file_name
WHERE calls.file_name IS NOT NULL
GROUP BY calls.file_name HAVING count(coalesce({CORE_FIELDS})) = 0"""

INSIGHT_REASK = _upsert_sql(
    f"FROM ({KEYWORD_MODEL_ANSWERS}) SEMI JOIN ({INSIGHT_REPROCESS_BATCHES}) USING (file_name)"
)

UNANSWERED_PROMPTS = f"""
SELECT file_name, prompt FROM ({INSIGHT_REPROCESS_BATCHES})
ANTI JOIN ({LATEST_USABLE_RESPONSES}) USING (file_name)
JOIN ({CALL_PROMPTS}) ON audio_filename = file_name"""
