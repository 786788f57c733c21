"""Queries that monitor the acoustic model or train new models and save them to a workspace."""

from pyspark.sql import DataFrame, SparkSession

from callsight.learning import calls, clusters, temperature, topics, voice
from callsight.reports import model_quality
from callsight.sources.inputs import Dataset
from callsight.sources.workspace import Workspace


def emotion_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fallback rate and label distribution drift."""
    return model_quality.label_drift(Dataset(spark, data_dir).emotion_history())


def weekly_emotion_calls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct call counts for each emotion, per week and overall."""
    return model_quality.weekly_emotion_calls(
        Dataset(spark, data_dir).emotion_history()
    )


def emotion_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new model's labels with the stored labels for the same segments."""
    dataset = Dataset(spark, data_dir)
    return model_quality.model_comparison(
        dataset.segment_scores(), dataset.emotion_history()
    )


def emotion_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per emotion against human-reviewed labels."""
    return model_quality.model_accuracy(Dataset(spark, data_dir).segment_scores())


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with observed accuracy, before and after temperature scaling."""
    return model_quality.confidence_calibration(
        Dataset(spark, data_dir).segment_scores()
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample unlabelled segments for review, with an equal quota per emotion."""
    return model_quality.audit_sample(Dataset(spark, data_dir).segment_scores())


def temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the softmax temperature to human-reviewed labels."""
    return temperature.fit_temperature(Dataset(spark, data_dir).segment_scores())


def voice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into eight clusters by voice embedding."""
    return clusters.cluster_voice_embeddings(Dataset(spark, data_dir).segment_scores())


def emotion_head_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classification head on reviewed labels and predict each segment's emotion."""
    scores = Dataset(spark, data_dir).segment_scores()
    return voice.train_emotion_head(scores, _model_path(spark))


def emotion_audio_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on prosodic features and predict each valid segment's emotion."""
    dataset = Dataset(spark, data_dir)
    return voice.train_prosody_classifier(
        dataset.segment_scores(), dataset.audio_files(), _model_path(spark)
    )


def call_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on human-labelled calls and predict each call's topic."""
    dataset = Dataset(spark, data_dir)
    segments = dataset.transcript_segments()
    return calls.classify_topics(segments, dataset.call_reviews(), _model_path(spark))


def patient_sentiment_distillation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict patient sentiment per call with a lightweight model distilled from stored responses."""
    dataset = Dataset(spark, data_dir)
    segments = dataset.transcript_segments()
    return calls.distill_sentiment(
        segments, dataset.insight_history(), _model_path(spark)
    )


def follow_up_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk model and predict the probability that each call needs a follow-up."""
    dataset = Dataset(spark, data_dir)
    return calls.predict_follow_up_risk(
        dataset.emotion_history(),
        dataset.insight_history(),
        dataset.call_reviews(),
        _model_path(spark),
    )


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call a topic using unsupervised learning, labelled with two keywords."""
    return topics.discover_topics(Dataset(spark, data_dir).transcript_segments())


def _model_path(spark: SparkSession) -> str:
    return Workspace(spark).path("model")
