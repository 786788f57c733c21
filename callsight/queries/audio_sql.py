"""DuckDB SQL for the queries in ``audio`` and ``emotion_jobs`` that do not read audio samples."""

EMOTION_LIST = (
    "['angry', 'calm', 'upset', 'fearful', 'happy', 'sad', 'neutral', 'surprised']"
)

PENDING_AUDIO_FILES = """
SELECT audio_filename, count(*) AS n_segments
FROM audio_segments ANTI JOIN emotion_history USING (audio_filename) GROUP BY ALL"""

DECODED_SCORES = f"""
SELECT *,
    coalesce(len(logits) = 0 OR len([z FOR z IN logits IF isfinite(z)]) < len(logits), true)
        AS failed,
    coalesce(CASE WHEN NOT failed THEN {EMOTION_LIST}[list_position(logits, list_max(logits))] END,
        'neutral') AS emotion_label,
    CASE WHEN failed THEN 0 ELSE round_even(
        1 / list_sum([exp((z::DOUBLE - list_max(logits)) / 1.5) FOR z IN logits]), 2)
    END::DOUBLE AS confidence
FROM segment_scores"""

EMOTION_FROM_LOGITS = (
    f"SELECT score_id, emotion_label, confidence, failed FROM ({DECODED_SCORES})"
)

EMOTION_LOAD_SCORES = f"""
WITH newest AS (
    SELECT * FROM ({DECODED_SCORES}) WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY audio_filename, speaker, start_sec, end_sec
        ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
)
SELECT s.audio_filename, s.speaker, s.text, s.start_sec::FLOAT AS start_sec,
    s.end_sec::FLOAT AS end_sec, coalesce(emotion_label, 'neutral') AS emotion_label,
    coalesce(confidence, 0)::FLOAT AS confidence
FROM (FROM audio_segments ANTI JOIN emotion_history USING (audio_filename)) s
LEFT JOIN newest n ON n.audio_filename = s.audio_filename
    AND n.speaker IS NOT DISTINCT FROM s.speaker
    AND n.start_sec IS NOT DISTINCT FROM s.start_sec AND n.end_sec IS NOT DISTINCT FROM s.end_sec
QUALIFY count(score_id) OVER (PARTITION BY s.audio_filename) > 0"""

EMOTION_DEDUPLICATE = """
SELECT * FROM emotion_history WHERE audio_filename IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY audio_filename, speaker, text, start_sec, end_sec
    ORDER BY processing_timestamp DESC NULLS LAST, confidence DESC NULLS LAST,
        emotion_label NULLS LAST) = 1"""
