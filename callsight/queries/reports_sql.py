"""DuckDB SQL for the queries in ``reports``."""

from callsight.queries.audio_sql import EMOTION_DEDUPLICATE
from callsight.queries.insight_jobs_sql import CONSISTENT_METADATA, ALL_FIELDS
from callsight.queries.text_sql import (
    BILLING_SEGMENTS,
    INSIGHT_PARSE,
    INSIGHT_PARSE_TOLERANT,
    words,
)

IS_SCORED = "(emotion_label IS NOT NULL AND confidence > 0 AND confidence <= 1)"

_IS_DISTRESS = "(emotion_label IN ('angry', 'upset', 'fearful', 'sad'))"
_N_NEGATIVE = "count(*) FILTER (patient_sentiment = 'negative') AS n_negative"
_RATES = "avg(resolved::INTEGER) AS resolution_rate, avg(distress) AS mean_distress"
_PRIORITY_ORDER = "round(priority, 9) DESC, file_name"


def _distress_sql(predicate: str) -> str:
    total_confidence = f"sum(confidence::DOUBLE) FILTER ({predicate})"
    return f"sum(if({_IS_DISTRESS}, confidence::DOUBLE, 0)) FILTER ({predicate}) / {total_confidence}"


def _worst_sentiment_sql(column: str) -> str:
    return f"""CASE WHEN bool_or({column} = 'negative') THEN 'negative'
        WHEN bool_or({column} = 'neutral') THEN 'neutral'
        WHEN bool_or({column} = 'positive') THEN 'positive' END AS {column}"""


CALL_DISTRESS = f"""
SELECT audio_filename, count(*) AS n_segments, count(*) FILTER ({IS_SCORED}) AS n_scored,
    {_distress_sql(IS_SCORED)} AS distress,
    {_distress_sql(f"{IS_SCORED} AND upper(speaker) = 'RIGHT'")} AS patient_distress,
    first(emotion_label ORDER BY n_alike DESC, emotion_label) FILTER ({IS_SCORED}) AS top_emotion
FROM (
    SELECT *,
        count(*) FILTER ({IS_SCORED}) OVER (PARTITION BY audio_filename, emotion_label) AS n_alike
    FROM emotion_history WHERE audio_filename IS NOT NULL
) GROUP BY audio_filename"""

CALL_FINDINGS = rf"""
SELECT file_name, {_worst_sentiment_sql("overall_sentiment")}, {_worst_sentiment_sql("provider_sentiment")},
    {_worst_sentiment_sql("patient_sentiment")},
    min(call_topic) FILTER (call_topic <> '' AND len(string_split(call_topic, ' ')) <= 2) AS topic,
    CASE WHEN bool_or(issue_resolved IN ('false', 'no', 'unresolved')) THEN false
        WHEN bool_or(issue_resolved IN ('true', 'yes', 'resolved')) THEN true END AS resolved
FROM (
    SELECT file_name, trim(regexp_replace(
        lower(COLUMNS('sentiment|call_topic|issue_resolved')), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
    FROM insight_history WHERE file_name IS NOT NULL
) GROUP BY file_name"""

CALL_OVERVIEW = f"""
SELECT coalesce(audio_filename, f.file_name) AS file_name, audio_filename IS NOT NULL AS has_audio,
    f.file_name IS NOT NULL AS has_text, distress, top_emotion, patient_sentiment, topic, resolved,
    coalesce(distress, 0) + if(resolved = false, 1, 0) AS priority
FROM ({CALL_DISTRESS}) FULL JOIN ({CALL_FINDINGS}) f ON audio_filename = f.file_name"""

_REGISTERED_CALLS = (
    f"({CALL_OVERVIEW}) LEFT JOIN ({CONSISTENT_METADATA}) USING (file_name)"
)

FOLLOW_UP_TOP = f"""
SELECT row_number() OVER (ORDER BY {_PRIORITY_ORDER})::INTEGER AS follow_up_rank,
    file_name, distress, resolved, priority
FROM ({CALL_OVERVIEW}) QUALIFY follow_up_rank <= 20"""

FOLLOW_UP_ACCURACY = f"""
WITH scored AS (
    SELECT file_name, needed_follow_up AS needed, unnest(['audio', 'text', 'combined']) AS ranking,
        round(unnest([coalesce(distress, 0), if(resolved = false, 1, 0), priority]), 9) AS score
    FROM ({CALL_OVERVIEW}) JOIN call_reviews USING (file_name)
    WHERE has_audio AND has_text AND needed_follow_up IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY ranking ORDER BY score DESC, file_name) AS place,
        count(*) OVER (PARTITION BY ranking) AS n
    FROM scored
), areas AS (
    SELECT ranking, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (ranking) WHERE a.needed AND NOT b.needed GROUP BY ranking
)
SELECT ranking, pct::INTEGER AS workload_pct,
    count(*) FILTER (place <= ceil(n * pct / 100)) AS n_flagged,
    count(*) FILTER (place <= ceil(n * pct / 100) AND needed) AS n_found,
    n_found / n_flagged AS flag_precision,
    n_found / nullif(count(*) FILTER (needed), 0) AS flag_recall, auc
FROM (SELECT *, unnest(range(10, 101, 10)) AS pct FROM placed) LEFT JOIN areas USING (ranking)
GROUP BY ranking, pct, auc"""

PROVIDER_FOLLOW_UP_QUEUE = f"""
SELECT provider_id, date_trunc('week', call_date)::DATE AS week_start,
    row_number() OVER (PARTITION BY provider_id, week_start ORDER BY {_PRIORITY_ORDER})::INTEGER
        AS queue_rank,
    file_name, priority, topic
FROM {_REGISTERED_CALLS} WHERE priority > 0 QUALIFY queue_rank <= 5"""

PROVIDER_SCORECARD = f"""
SELECT CASE grouping(provider_id, month_start)
        WHEN 0 THEN 'month' WHEN 1 THEN 'provider' ELSE 'all' END AS grain,
    provider_id, month_start, count(*) AS n_calls, {_N_NEGATIVE}, {_RATES}
FROM (SELECT *, date_trunc('month', call_date)::DATE AS month_start FROM {_REGISTERED_CALLS})
GROUP BY ROLLUP (provider_id, month_start)"""

DAILY_SENTIMENT_TREND = f"""
SELECT *, sum(n_negative) OVER week / sum(n_calls) OVER week AS negative_share_7d
FROM (
    SELECT call_date, count(*) AS n_calls,
        count(*) FILTER (overall_sentiment = 'negative') AS n_negative,
        count(*) FILTER (NOT resolved) AS n_unresolved
    FROM ({CALL_FINDINGS}) JOIN ({CONSISTENT_METADATA}) USING (file_name)
    WHERE call_date IS NOT NULL GROUP BY call_date
) WINDOW week AS (ORDER BY call_date RANGE INTERVAL 6 DAYS PRECEDING)"""

TOPIC_OUTCOMES = f"""
SELECT topic, count(*) AS n_calls, count(*) / sum(count(*)) OVER () AS share, {_N_NEGATIVE},
    {_RATES}
FROM ({CALL_OVERVIEW}) WHERE has_text GROUP BY topic"""

BILLING_CALL_OUTCOMES = f"""
SELECT CASE sides WHEN 'LEFT,RIGHT' THEN 'both' WHEN 'LEFT' THEN 'provider'
        WHEN 'RIGHT' THEN 'patient' ELSE 'neither' END AS mentioned_by,
    count(*) AS n_calls, {_RATES}, avg(duration_sec) AS mean_duration_sec
FROM (SELECT DISTINCT audio_filename AS file_name FROM transcript_segments)
LEFT JOIN (
    SELECT audio_filename AS file_name,
        string_agg(DISTINCT upper(speaker), ',' ORDER BY upper(speaker)) AS sides
    FROM ({BILLING_SEGMENTS}) WHERE upper(speaker) IN ('LEFT', 'RIGHT') GROUP BY ALL
) USING (file_name)
LEFT JOIN ({CALL_OVERVIEW}) USING (file_name)
LEFT JOIN (SELECT file_name, max(duration_sec) AS duration_sec FROM call_registry GROUP BY ALL)
    USING (file_name)
WHERE file_name IS NOT NULL GROUP BY mentioned_by"""

VOICE_TEXT_AGREEMENT = f"""
SELECT voice, patient_sentiment, count(*) AS n_calls,
    count(*) / sum(count(*)) OVER (PARTITION BY patient_sentiment) AS share
FROM (
    SELECT audio_filename AS file_name,
        if(avg({_IS_DISTRESS}::INTEGER) > 0.5, 'distressed', 'settled') AS voice
    FROM emotion_history WHERE {IS_SCORED} AND upper(speaker) = 'RIGHT' GROUP BY audio_filename
) JOIN ({CALL_FINDINGS}) USING (file_name)
WHERE patient_sentiment IS NOT NULL GROUP BY voice, patient_sentiment"""

_SCORED_SEGMENTS = f"""
SELECT *, CASE upper(speaker) WHEN 'LEFT' THEN 'provider' WHEN 'RIGHT' THEN 'patient' END AS role
FROM ({EMOTION_DEDUPLICATE})
WHERE {IS_SCORED} AND isfinite(start_sec) AND isfinite(end_sec) AND role IS NOT NULL"""

_SCORED_PATIENT_SEGMENTS = f"""
SELECT *, count(*) OVER (PARTITION BY audio_filename) AS n, row_number() OVER (
    PARTITION BY audio_filename ORDER BY start_sec, end_sec, emotion_label) AS place
FROM ({_SCORED_SEGMENTS}) WHERE role = 'patient'"""

EMOTION_TRANSITIONS = f"""
SELECT *, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_role, from_label, to_role) AS share
FROM (
    SELECT lag(role) OVER heard AS from_role, lag(emotion_label) OVER heard AS from_label,
        role AS to_role, emotion_label AS to_label
    FROM ({_SCORED_SEGMENTS})
    WINDOW heard AS (PARTITION BY audio_filename ORDER BY start_sec, end_sec, role, emotion_label)
) WHERE from_role IS NOT NULL GROUP BY from_role, from_label, to_role, to_label"""

DISTRESS_EPISODES = f"""
SELECT audio_filename,
    row_number() OVER (PARTITION BY audio_filename ORDER BY island)::INTEGER AS episode_index,
    min(start_sec) AS start_sec, max(end_sec) AS end_sec, count(*) AS n_segments,
    avg(confidence::DOUBLE) AS mean_confidence
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY audio_filename ORDER BY place) AS island
    FROM ({_SCORED_PATIENT_SEGMENTS}) WHERE {_IS_DISTRESS}
) GROUP BY audio_filename, island HAVING count(*) >= 3"""

PATIENT_EMOTION_SHIFT = f"""
SELECT halves.*, CASE sign(late_distress - early_distress)
    WHEN -1 THEN 'eased' WHEN 1 THEN 'worsened' ELSE 'steady' END AS course, resolved
FROM (
    SELECT audio_filename, n AS n_segments,
        count(*) FILTER ({_IS_DISTRESS} AND place <= n // 2) AS early_distress,
        count(*) FILTER ({_IS_DISTRESS} AND place > n - n // 2) AS late_distress
    FROM ({_SCORED_PATIENT_SEGMENTS}) WHERE n >= 2 GROUP BY audio_filename, n
) halves LEFT JOIN ({CALL_FINDINGS}) ON file_name = audio_filename"""

# DuckDB's levenshtein counts bytes, so TOPIC_VARIANT_GROUPS matches one-character edits explicitly.
CALL_TALK_TIME = """
WITH spans AS (
    SELECT DISTINCT audio_filename, unnest([upper(speaker), 'ANY']) AS track,
        greatest(floor(start_sec * 1000 + 0.5), 0) AS a, floor(end_sec * 1000 + 0.5) AS b
    FROM transcript_segments
    WHERE audio_filename IS NOT NULL AND upper(speaker) IN ('LEFT', 'RIGHT')
        AND abs(start_sec) < 2 ** 53 / 1000 AND abs(end_sec) < 2 ** 53 / 1000 AND a < b
), placed AS (
    SELECT *,
        coalesce(max(b) OVER (PARTITION BY audio_filename, track ORDER BY a, b
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS own_until,
        greatest(b - greatest(a, own_until), 0) / 1000 AS added,
        max(b) FILTER (track = 'RIGHT') OVER by_start AS patient_until,
        max(b) FILTER (track = 'LEFT')
            OVER (by_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS provider_until
    FROM spans WINDOW by_start AS (PARTITION BY audio_filename ORDER BY a)
)
SELECT audio_filename,
    sum(if(track = 'LEFT', added, 0)) AS provider_sec,
    sum(if(track = 'RIGHT', added, 0)) AS patient_sec,
    round(sum(if(track = 'ANY', -added, added)), 3) AS overlap_sec,
    round((max(b) - min(a)) / 1000 - sum(added) FILTER (track = 'ANY'), 3) AS silence_sec,
    count(*) FILTER (track = 'LEFT' AND own_until <= a AND a < patient_until) AS n_provider_cut_ins,
    count(*) FILTER (track = 'RIGHT' AND own_until <= a AND a < provider_until) AS n_patient_cut_ins
FROM placed GROUP BY audio_filename"""

TOPIC_VARIANT_GROUPS = f"""
WITH RECURSIVE topics AS (
    SELECT topic, count(*) AS n_calls FROM ({CALL_FINDINGS}) WHERE topic IS NOT NULL GROUP BY topic
), shortened AS (
    SELECT topic, place, left(topic, place) || substr(topic, place + 2) AS rest
    FROM (SELECT topic, unnest(range(length(topic))) AS place FROM topics)
), links AS (
    SELECT x.topic AS a, y.topic AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT topic, rest FROM shortened WHERE rest IN (SELECT topic FROM topics)
    UNION SELECT rest, topic FROM shortened WHERE rest IN (SELECT topic FROM topics)
), reached AS (
    SELECT topic AS a, topic AS b FROM topics
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT own.topic, own.n_calls,
    first(other.topic ORDER BY other.n_calls DESC, other.topic) AS canonical_topic,
    sum(other.n_calls)::BIGINT AS group_calls
FROM reached JOIN topics own ON own.topic = a JOIN topics other ON other.topic = b
GROUP BY own.topic, own.n_calls"""

UNRESOLVED_PHRASES = f"""
SELECT phrase, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (
    SELECT unnest([said[i] || ' ' || said[i + 1] FOR i IN range(1, len(said))]) AS phrase
    FROM (
        SELECT {words("text")} AS said FROM transcript_segments
        WHERE upper(speaker) = 'RIGHT'
            AND audio_filename IN (SELECT file_name FROM ({CALL_FINDINGS}) WHERE NOT resolved)
    )
) GROUP BY phrase QUALIFY approx_count >= 0.0015 * n_total"""

DISTRESS_WORDS = f"""
WITH segments AS (
    SELECT list_distinct({words("text")}) AS said, {_IS_DISTRESS} AS distressed
    FROM emotion_history WHERE {IS_SCORED} AND upper(speaker) = 'RIGHT'
), cells AS (
    SELECT word, count(*) FILTER (distressed) AS n_distress,
        count(*) FILTER (NOT distressed) AS n_other,
        n_distress + 0.5::DOUBLE AS a, n_other + 0.5::DOUBLE AS b
    FROM (SELECT unnest(said) AS word, distressed FROM segments) GROUP BY word
)
SELECT word, n_distress, n_other, ln(a * d / (b * c)) AS log_odds,
    log_odds / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z_score
FROM (
    SELECT *, (SELECT count(*) FROM segments WHERE distressed) + 1 - a AS c,
        (SELECT count(*) FROM segments WHERE NOT distressed) + 1 - b AS d
    FROM cells
)"""

ANSWER_CONSISTENCY = rf"""
SELECT field, count(*) AS n_calls, count(*) FILTER (n_wordings = 1) AS n_alike,
    n_alike / n_calls AS share_alike
FROM (
    SELECT field,
        count(DISTINCT trim(regexp_replace(lower(value), '[\s\v]+', ' ', 'g'), ' ')) AS n_wordings
    FROM (UNPIVOT ({INSIGHT_PARSE_TOLERANT}) ON {ALL_FIELDS} INTO NAME field VALUE value)
    WHERE file_name IS NOT NULL GROUP BY file_name, field HAVING count(*) > 1
) GROUP BY field"""

RESPONSE_FAILURE_REPORT = f"""
SELECT response_date, outcome, count(*) AS n_responses, count(DISTINCT file_name) AS n_calls,
    count(*) / sum(count(*)) OVER (PARTITION BY response_date) AS share
FROM (
    SELECT DISTINCT response_id, file_name, responded_at::DATE AS response_date, CASE
        WHEN coalesce(response_text, '') = '' THEN 'no answer'
        WHEN response_id IN (SELECT response_id FROM ({INSIGHT_PARSE})
            WHERE coalesce({ALL_FIELDS}) IS NOT NULL) THEN 'parsed'
        WHEN response_id IN (SELECT response_id FROM ({INSIGHT_PARSE_TOLERANT})
            WHERE coalesce({ALL_FIELDS}) IS NOT NULL) THEN 'rescued'
        ELSE 'unusable' END AS outcome
    FROM model_responses
) GROUP BY response_date, outcome"""

CALL_COVERAGE = """
SELECT 1 IN seen AS registered, 2 IN seen AS has_file, 3 IN seen AS has_audio_segments,
    4 IN seen AS has_transcript, 5 IN seen AS has_emotion, 6 IN seen AS has_insight,
    count(*) AS n_calls
FROM (
    SELECT list(source) AS seen FROM (
        SELECT file_name, 1 AS source FROM call_registry
        UNION SELECT file_name, 2 FROM audio_files
        UNION SELECT audio_filename, 3 FROM audio_segments
        UNION SELECT audio_filename, 4 FROM transcript_segments
        UNION SELECT audio_filename, 5 FROM emotion_history
        UNION SELECT file_name, 6 FROM insight_history
    ) WHERE file_name IS NOT NULL GROUP BY file_name
) GROUP BY ALL"""
