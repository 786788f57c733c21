"""DuckDB SQL for the queries in ``text``, over views named after the dataset's tables."""

_SEGMENT_ORDER = "start_sec NULLS FIRST, end_sec NULLS FIRST, speaker, text"
_LINE = "speaker || ': ' || text"


def _joined(line_expr: str) -> str:
    return f"coalesce(string_agg({line_expr}, chr(10) ORDER BY {_SEGMENT_ORDER}), '')"


def words(text_expr: str) -> str:
    """Return SQL that tokenizes ``text_expr`` into lowercase words.

    The dotted capital I (U+0130) is replaced first because DuckDB's ``lower`` would drop its dot.
    """
    lowercase_expr = "lower(replace(run, 'İ', 'i' || chr(775)))"
    return rf"[{lowercase_expr} FOR run IN regexp_extract_all({text_expr}, '\p{{L}}+')]"


def _is_strict_json(text_expr: str) -> str:
    """Return a SQL predicate that checks whether ``text_expr`` is strictly valid JSON.

    DuckDB's ``json_valid`` accepts trailing commas, NaN and Infinity, so those need a separate check.
    """
    without_strings = (
        rf"""regexp_replace({text_expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    )
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, ',\s*[\]}}]|(?i:nan|inf)')"
    )
    return f"(json_valid({text_expr}) AND NOT {has_nonstandard_syntax})"


def extract_first_json_sql(response_expr: str) -> str:
    """Return SQL that extracts a response's first single-line ``{...}`` if it is valid JSON."""
    candidate = rf"regexp_extract({response_expr}, '\{{[^}}\n\r\x{{85}}\x{{2028}}\x{{2029}}]*\}}')"
    return f"CASE WHEN {_is_strict_json(candidate)} THEN {candidate} END"


def extract_tolerant_json_sql(response_expr: str) -> str:
    """Return SQL that extracts the valid JSON object starting at a response's first opening brace."""
    parts = rf"string_split(regexp_extract({response_expr}, '(?s)\{{.*'), '}}')"
    candidates = (
        f"[array_to_string({parts}[:n], '}}') || '}}' FOR n IN range(1, len({parts}))]"
    )
    return f"[piece FOR piece IN {candidates} IF {_is_strict_json('piece')}][1]"


CORE_JSON_FIELDS = """
    object ->> '$.overall_sentiment' AS overall_sentiment,
    object ->> '$.provider_sentiment' AS provider_sentiment,
    object ->> '$.patient_sentiment' AS patient_sentiment,
    object ->> '$.call_topic' AS call_topic,
    object ->> '$.issue_resolved' AS issue_resolved"""

_ALL_JSON_FIELDS = f"{CORE_JSON_FIELDS}, object ->> '$.billing' AS billing_mentioned"

CALL_TRANSCRIPTS = f"""
SELECT audio_filename, count({_LINE}) AS n_lines, {_joined(_LINE)} AS transcript
FROM transcript_segments GROUP BY audio_filename"""

TRANSCRIPTS_WITH_TEXT_LIMIT = f"""
SELECT audio_filename, {_joined("speaker || ': ' || left(text, 3000)")} AS transcript,
    count(lost) AS n_cut, coalesce(sum(lost), 0)::BIGINT AS chars_cut
FROM (
    SELECT *,
        CASE WHEN speaker IS NOT NULL AND length(text) > 3000 THEN length(text) - 3000 END AS lost
    FROM transcript_segments
) GROUP BY audio_filename"""

TRANSCRIPT_WINDOWS = f"""
SELECT audio_filename, (chars_before // 4000)::BIGINT AS window_index, count(*) AS n_lines,
    string_agg({_LINE}, chr(10) ORDER BY chars_before) AS window_text
FROM (
    SELECT *, coalesce(sum(length({_LINE}) + 1) OVER (
        PARTITION BY audio_filename ORDER BY {_SEGMENT_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS chars_before
    FROM transcript_segments WHERE speaker IS NOT NULL AND text IS NOT NULL
) GROUP BY ALL"""

EMOTION_ANNOTATED_TRANSCRIPTS = f"""
SELECT audio_filename, count({_LINE}) AS n_lines, count({_LINE} || heard) AS n_tagged,
    {_joined("speaker || coalesce(' [' || heard || ']', '') || ': ' || text")} AS transcript
FROM (
    SELECT *, (
        SELECT first(emotion_label ORDER BY confidence DESC, emotion_label) FROM emotion_history e
        WHERE e.audio_filename = s.audio_filename AND e.speaker = s.speaker
            AND e.start_sec = s.start_sec::FLOAT AND e.end_sec = s.end_sec::FLOAT
            AND emotion_label IS NOT NULL AND confidence > 0 AND confidence <= 1) AS heard
    FROM transcript_segments s
    WHERE audio_filename IN (SELECT audio_filename FROM emotion_history)
) GROUP BY audio_filename"""

CALL_PROMPTS = f"""
SELECT audio_filename,
    'You are an expert healthcare sentiment analyst. Analyze the transcript between a PROVIDER '
    || '(LEFT) and a PATIENT (RIGHT). Extract: Overall Sentiment, Provider Sentiment, Patient '
    || 'Sentiment, Call Topic, Resolution Status, and if Billing/Insurance was discussed. '
    || 'Return ONLY a valid JSON object.' || chr(10) || chr(10) || 'CONVERSATION:' || chr(10)
    || transcript || chr(10) || chr(10) || 'Return JSON.' AS prompt,
    length(prompt) AS n_chars
FROM ({CALL_TRANSCRIPTS})"""


def _sentiment_sql(line_pattern: str) -> str:
    polarity = "CASE cue_value WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END"
    net_score = f"sum({polarity}) FILTER (cue_kind = 'sentiment' AND line ILIKE '{line_pattern}')"
    return f"CASE sign({net_score}) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END"


def _keyword_findings_sql(source_sql: str) -> str:
    """Return SQL for the six keyword model fields per ``id`` and ``transcript`` in ``source_sql``."""
    return f"""
WITH texts AS (
    SELECT id, string_split(transcript, chr(10)) AS lines FROM ({source_sql})
), lines AS (
    SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM texts
), votes AS (
    SELECT * FROM (
        SELECT *, unnest({words("line")}) AS word,
            generate_subscripts({words("line")}, 1) AS word_number
        FROM lines
    ) JOIN cue_words USING (word)
)
SELECT texts.id,
    {_sentiment_sql("%")} AS overall_sentiment,
    {_sentiment_sql("LEFT: %")} AS provider_sentiment,
    {_sentiment_sql("RIGHT: %")} AS patient_sentiment,
    coalesce(first(cue_value ORDER BY n_votes DESC, cue_value)
        FILTER (cue_kind = 'topic'), 'general') AS call_topic,
    coalesce(last(cue_value ORDER BY line_number, word_number)
        FILTER (cue_kind = 'resolution'), 'unknown') AS issue_resolved,
    (count(*) FILTER (cue_kind = 'billing') > 0)::VARCHAR AS billing_mentioned
FROM texts LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY id, cue_kind, cue_value) AS n_votes FROM votes
) v ON v.id IS NOT DISTINCT FROM texts.id
GROUP BY texts.id"""


_CALLS = f"SELECT audio_filename AS id, transcript FROM ({CALL_TRANSCRIPTS})"

KEYWORD_MODEL_ANSWERS = f"""
SELECT id AS file_name, * EXCLUDE (id), printf(
    '{{"overall_sentiment": "%s", "provider_sentiment": "%s", "patient_sentiment": "%s", '
    || '"call_topic": "%s", "issue_resolved": "%s", "billing": "%s"}}',
    overall_sentiment, provider_sentiment, patient_sentiment, call_topic, issue_resolved,
    billing_mentioned) AS raw_llm_response
FROM ({_keyword_findings_sql(_CALLS)})"""

_WINDOWS = f"""
SELECT struct_pack(file_name := audio_filename, window_index, n_lines) AS id,
    window_text AS transcript
FROM ({TRANSCRIPT_WINDOWS})"""

WINDOW_INSIGHTS = (
    f"SELECT unnest(id), * EXCLUDE (id) FROM ({_keyword_findings_sql(_WINDOWS)})"
)

INSIGHT_PARSE = f"""
SELECT DISTINCT response_id, file_name, {_ALL_JSON_FIELDS}
FROM (SELECT *, {extract_first_json_sql("response_text")} AS object FROM model_responses)"""

INSIGHT_PARSE_TOLERANT = f"""
SELECT DISTINCT response_id, file_name, object IS NOT NULL AS parsed, {_ALL_JSON_FIELDS}
FROM (SELECT *, {extract_tolerant_json_sql("response_text")} AS object FROM model_responses)"""

BILLING_SEGMENTS = f"""
SELECT audio_filename, speaker, start_sec, end_sec, len(hits)::INTEGER AS n_hits,
    array_to_string(list_sort(list_distinct(hits)), ',') AS terms
FROM (
    SELECT *, [said FOR said IN {words("text")} IF list_contains(cues, said)] AS hits
    FROM (
        SELECT *, (SELECT list(word) FROM cue_words WHERE cue_kind = 'billing') AS cues
        FROM transcript_segments
    )
) WHERE len(hits) > 0"""

SEGMENT_VALIDATION = """
SELECT audio_filename, speaker, text, start_sec, end_sec, CASE
    WHEN coalesce(audio_filename, '') = '' THEN 'no name'
    WHEN NOT coalesce(isfinite(start_sec) AND isfinite(end_sec), false) THEN 'no time'
    WHEN start_sec < 0 THEN 'negative start'
    WHEN end_sec <= start_sec THEN 'no length'
    WHEN coalesce(upper(speaker), '') NOT IN ('LEFT', 'RIGHT') THEN 'unknown speaker'
    WHEN coalesce(text, '') = '' THEN 'no text'
    WHEN row_number() OVER (PARTITION BY audio_filename, speaker, text, start_sec, end_sec) > 1
        THEN 'repeat'
    END AS reason
FROM transcript_segments QUALIFY reason IS NOT NULL"""
