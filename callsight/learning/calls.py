"""Call-level classifiers: topic and sentiment from text, follow-up risk from model outputs."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.answers import SENTIMENT_FIELDS, SENTIMENTS
from callsight.functions.text import extract_words
from callsight.functions.values import is_patient
from callsight.learning.classifier import is_held_out, predict, train
from callsight.reports.calls import call_distress, call_findings
from callsight.sources.shared import checkpoint

# Number of hash buckets for words, which bounds the row size for long calls. A model has
# a weight for every hashed term in its training set.
N_TERMS = 2**18


def classify_topics(
    segments: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled calls and return a ``predicted_topic`` for every call with text."""
    labels = reviews.select("file_name", F.col("reviewed_topic").alias("label"))
    predictions = _classify_by_words(segments, F.col("text"), labels, model_path)
    return predictions.select(
        "file_name", "held_out", F.col("predicted").alias("predicted_topic")
    )


def predict_topics(segments: DataFrame, model_path: str) -> DataFrame:
    """Return a ``predicted_topic`` for new calls using a model saved by ``classify_topics``."""
    predictions = predict(
        PipelineModel.load(model_path), _extract_terms(segments, F.col("text"))
    )
    return predictions.select("file_name", F.col("predicted").alias("predicted_topic"))


def distill_sentiment(
    segments: DataFrame, insights: DataFrame, model_path: str
) -> DataFrame:
    """Train on patient text with stored patient sentiments as labels, then score all calls."""
    labels = call_findings(insights).select(
        "file_name", F.col("patient_sentiment").alias("label")
    )
    predictions = _classify_by_words(
        segments, F.when(is_patient(), F.col("text")), labels, model_path
    )
    return predictions.select(
        "file_name",
        "held_out",
        F.col("label").alias("teacher_sentiment"),
        F.col("predicted").alias("predicted_sentiment"),
    )


def predict_follow_up_risk(
    emotions: DataFrame, insights: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train on acoustic and text model outputs and predict each call's follow-up probability."""
    distress = call_distress(emotions).withColumnRenamed("audio_filename", "file_name")
    calls = distress.join(call_findings(insights), "file_name", "full")
    feature_cols = [
        F.col("distress"),
        F.col("distress").isNull(),
        F.col("patient_distress"),
        F.col("patient_distress").isNull(),
        F.log1p("n_scored"),
        F.col("resolved"),
        ~F.col("resolved"),
        *[
            F.col(field) == sentiment
            for field in SENTIMENT_FIELDS
            for sentiment in SENTIMENTS
        ],
    ]
    features = array_to_vector(
        F.array(*[F.zeroifnull(col.cast("double")) for col in feature_cols])
    )
    examples = checkpoint(
        calls.join(reviews, "file_name", "left").select(
            "file_name",
            is_held_out("file_name"),
            F.col("needed_follow_up").cast("string").alias("label"),
            features.alias("features"),
        )
    )
    probabilities = F.col("beliefs")
    risk = F.when(probabilities.isNotNull(), F.zeroifnull(probabilities["true"])).alias(
        "risk"
    )
    model = train(examples, model_path, regularization=0.01)
    return predict(model, examples).select("file_name", "held_out", risk)


def _classify_by_words(
    segments: DataFrame, text: Column, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on binary bag-of-words features from each call's ``text``, then score all calls."""
    labelled = _extract_terms(segments, text).join(labels, "file_name", "left")
    examples = checkpoint(labelled.withColumn("held_out", is_held_out("file_name")))
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=N_TERMS + 1, binary=True
    )
    return predict(
        train(examples, model_path, regularization=0.1, stages=[vectorizer]), examples
    )


def _extract_terms(segments: DataFrame, text: Column) -> DataFrame:
    """Return hashed ``terms`` for each call with a non-null file name and text.

    A sentinel term is appended to every call so that the array is never empty.
    """
    word = F.explode_outer(extract_words(text)).alias("word")
    term = F.when(F.isnotnull("word"), F.pmod(F.hash(F.lower("word")), N_TERMS))
    return (
        segments.dropna(subset=["audio_filename", "text"])
        .select(F.col("audio_filename").alias("file_name"), word)
        .groupBy("file_name")
        .agg(
            F.array_append(F.collect_set(term), N_TERMS)
            .cast("array<string>")
            .alias("terms")
        )
    )
