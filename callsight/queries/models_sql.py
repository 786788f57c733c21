"""DuckDB SQL for the queries in ``models`` that have an exact expected result."""

from callsight.queries.audio_sql import DECODED_SCORES, EMOTION_LIST
from callsight.queries.reports_sql import IS_SCORED

EMOTIONS_BY_WEEK = r"""
SELECT *, date_trunc('week', try_cast(
    regexp_extract(processing_timestamp, '^\d{4}-\d{2}-\d{2}') AS DATE))::DATE AS week_start
FROM emotion_history WHERE week_start IS NOT NULL"""

# Drift is the total variation distance: sum(|p - q|) / 2 = 1 - sum(min(p, q)).
EMOTION_LABEL_DRIFT = f"""
WITH shares AS (
    SELECT week_start, emotion_label,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM ({EMOTIONS_BY_WEEK}) WHERE {IS_SCORED} GROUP BY week_start, emotion_label
), drifts AS (
    SELECT this.week_start, 1 - sum(least(this.share, coalesce(earlier.share, 0))) AS drift
    FROM shares this LEFT JOIN shares earlier
        ON earlier.week_start = this.week_start - 7 AND earlier.emotion_label = this.emotion_label
    WHERE this.week_start - 7 IN (SELECT week_start FROM shares) GROUP BY this.week_start
)
SELECT week_start, count(*) AS n_rows,
    count(*) FILTER (emotion_label = 'neutral' AND confidence = 0) / count(*) AS fallback_share,
    count(*) FILTER ({IS_SCORED}) AS n_scored, drift
FROM ({EMOTIONS_BY_WEEK}) LEFT JOIN drifts USING (week_start) GROUP BY week_start, drift"""

EMOTION_MODEL_COMPARISON = f"""
SELECT *, count(*) AS n_scores, count(*) / sum(count(*)) OVER (PARTITION BY old_label) AS share
FROM (
    SELECT (
        SELECT first(emotion_label ORDER BY confidence DESC, emotion_label) FROM emotion_history e
        WHERE e.audio_filename = s.audio_filename AND e.speaker = s.speaker AND {IS_SCORED}
            AND e.start_sec = s.start_sec::FLOAT AND e.end_sec = s.end_sec::FLOAT
    ) AS old_label, emotion_label AS new_label
    FROM ({DECODED_SCORES}) s WHERE NOT failed
) WHERE old_label IS NOT NULL GROUP BY old_label, new_label"""

EMOTION_MODEL_ACCURACY = f"""
WITH judged AS (
    SELECT reviewed_label AS heard, emotion_label AS predicted FROM ({DECODED_SCORES})
    WHERE NOT failed AND reviewed_label IN {EMOTION_LIST}
), counts AS (
    SELECT emotion_label,
        (SELECT count(*) FROM judged WHERE heard = emotion_label) AS n_reviewed,
        (SELECT count(*) FROM judged WHERE predicted = emotion_label) AS n_predicted,
        (SELECT count(*) FROM judged WHERE heard = emotion_label AND heard = predicted) AS n_correct
    FROM (SELECT unnest({EMOTION_LIST}) AS emotion_label)
)
SELECT *, n_correct / nullif(n_predicted, 0) AS label_precision,
    n_correct / nullif(n_reviewed, 0) AS label_recall,
    2 * n_correct / nullif(n_predicted + n_reviewed, 0) AS f1
FROM counts"""

CONFIDENCE_CALIBRATION = f"""
SELECT setting, least(floor(10 * round(top, 9)), 9)::INTEGER AS bin_index, count(*) AS n_segments,
    avg(top) AS mean_confidence, avg((emotion_label = reviewed_label)::INTEGER) AS accuracy
FROM (
    SELECT *, 1 / list_sum([exp((z::DOUBLE - list_max(logits)) / t) FOR z IN logits]) AS top
    FROM (
        SELECT *, unnest(['raw', 'scaled']) AS setting, unnest([1.0, 1.5]) AS t
        FROM ({DECODED_SCORES})
        WHERE NOT failed AND len(logits) = 8 AND reviewed_label IN {EMOTION_LIST}
    )
) GROUP BY ALL"""

REVIEW_SAMPLE = f"""
SELECT score_id, audio_filename, speaker, start_sec, end_sec, emotion_label,
    greatest(count(*) OVER (PARTITION BY emotion_label) / 25, 1) AS weight
FROM ({DECODED_SCORES}) WHERE NOT failed AND reviewed_label IS NULL AND audio_filename IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emotion_label ORDER BY md5(score_id::VARCHAR)) <= 25"""
