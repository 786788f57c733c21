"""Reports on calls, call outcomes and job health."""

from pyspark.sql import DataFrame, SparkSession

from callsight.operators.billing import find_billing_mentions, get_billing_terms
from callsight.reports import (
    calls,
    dynamics,
    follow_up,
    operations,
    outcomes,
    speakers,
    wording,
)
from callsight.sources.inputs import Dataset


def call_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's distress score and most frequent emotion."""
    return calls.call_distress(Dataset(spark, data_dir).emotion_history())


def call_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's normalized sentiments, topic and resolution status."""
    return calls.call_findings(Dataset(spark, data_dir).insight_history())


def call_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call's audio and text results and compute its follow-up priority."""
    dataset = Dataset(spark, data_dir)
    return calls.call_overview(dataset.emotion_history(), dataset.insight_history())


def follow_up_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 calls with the highest follow-up priority."""
    return follow_up.top_priority_calls(call_overview(spark, data_dir))


def follow_up_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the audio, text and combined follow-up rankings at each workload level."""
    reviews = Dataset(spark, data_dir).call_reviews()
    return follow_up.ranking_accuracy(call_overview(spark, data_dir), reviews)


def provider_follow_up_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priority calls per provider and week."""
    registry = Dataset(spark, data_dir).call_registry()
    return follow_up.provider_queues(call_overview(spark, data_dir), registry)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call count, sentiment, resolution and distress by provider and month, with totals."""
    registry = Dataset(spark, data_dir).call_registry()
    return outcomes.provider_scorecard(call_overview(spark, data_dir), registry)


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and unresolved calls per day, with the rolling 7-day negative share."""
    registry = Dataset(spark, data_dir).call_registry()
    return outcomes.daily_sentiment_trend(call_findings(spark, data_dir), registry)


def topic_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume, resolution rate and mean distress by topic."""
    return outcomes.topic_outcomes(call_overview(spark, data_dir))


def billing_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call duration, resolution and distress by which party mentioned billing."""
    dataset = Dataset(spark, data_dir)
    segments = dataset.transcript_segments()
    overview = call_overview(spark, data_dir)
    mentions = find_billing_mentions(segments, get_billing_terms(dataset.cue_words()))
    return outcomes.billing_outcomes(
        segments, mentions, overview, dataset.call_registry()
    )


def voice_text_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate patients' vocal distress against their text sentiment."""
    emotions = Dataset(spark, data_dir).emotion_history()
    return outcomes.voice_text_agreement(emotions, call_findings(spark, data_dir))


def emotion_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotion transitions between consecutive segments within calls."""
    return dynamics.emotion_transitions(Dataset(spark, data_dir).emotion_history())


def distress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained patient distress in each call."""
    return dynamics.distress_episodes(Dataset(spark, data_dir).emotion_history())


def patient_emotion_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient distress between the first and second half of each call."""
    emotions = Dataset(spark, data_dir).emotion_history()
    return dynamics.patient_emotion_shift(emotions, call_findings(spark, data_dir))


def call_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's talk time and interruptions per speaker, plus overlap and silence."""
    return speakers.talk_time(Dataset(spark, data_dir).transcript_segments())


def topic_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plurals and misspellings of each topic under one canonical name."""
    return wording.topic_variant_groups(call_findings(spark, data_dir))


def unresolved_phrases_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent patient bigrams in unresolved calls, with approximate counts."""
    segments = Dataset(spark, data_dir).transcript_segments()
    return wording.unresolved_phrases(segments, call_findings(spark, data_dir))


def distress_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their log odds ratio in distressed versus other patient segments."""
    return wording.distress_words(Dataset(spark, data_dir).emotion_history())


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field agreement across the text model's repeated responses for the same call."""
    return operations.answer_consistency(Dataset(spark, data_dir).model_responses())


def response_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text model's responses by day and parse outcome."""
    return operations.response_failures(Dataset(spark, data_dir).model_responses())


def call_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by which of the six tables contain them, to reveal coverage gaps."""
    dataset = Dataset(spark, data_dir)
    return operations.call_coverage(
        {
            "registered": dataset.call_registry().select("file_name"),
            "has_file": dataset.audio_files().select("file_name"),
            "has_audio_segments": dataset.audio_segments().select("audio_filename"),
            "has_transcript": dataset.transcript_segments().select("audio_filename"),
            "has_emotion": dataset.emotion_history().select("audio_filename"),
            "has_insight": dataset.insight_history().select("file_name"),
        }
    )


def segment_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate segment length percentiles per speaker to help assess the quality thresholds."""
    return operations.segment_length_quantiles(
        Dataset(spark, data_dir).audio_segments()
    )
