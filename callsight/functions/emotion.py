"""Convert acoustic model logits to emotion labels and confidence scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsight.functions.values import all_finite

# The emotion classes in the order of the model's logits, and the softmax temperature.
EMOTIONS = ("angry", "calm", "upset", "fearful", "happy", "sad", "neutral", "surprised")
TEMPERATURE = 1.5

# A rejected or failed segment is stored under this label, with confidence 0.
FALLBACK_EMOTION = "neutral"

DISTRESS_EMOTIONS = ("angry", "upset", "fearful", "sad")


def get_emotion_label(class_index: Column) -> Column:
    """Return the label for a class index, defaulting to neutral for unknown indices."""
    return F.coalesce(
        F.get(F.lit(list(EMOTIONS)), class_index), F.lit(FALLBACK_EMOTION)
    )


def top_emotion(logits: Column) -> Column:
    """Return the emotion with the largest logit, breaking ties by lowest class index."""
    return get_emotion_label(
        F.array_position(logits, F.array_max(logits)).cast("int") - 1
    )


def max_softmax_probability(
    logits: Column, temperature: Column | float = TEMPERATURE
) -> Column:
    """Return the largest softmax probability, subtracting the max logit to avoid overflow."""
    max_logit = F.array_max(logits).cast("double")
    return 1 / F.aggregate(
        logits, F.lit(0.0), lambda acc, x: acc + F.exp((x - max_logit) / temperature)
    )


def softmax_probabilities(logits: Column, temperature: float = TEMPERATURE) -> Column:
    """Return the softmax probability of every class."""
    max_logit = F.array_max(logits).cast("double")
    max_prob = max_softmax_probability(logits, temperature)
    return F.transform(
        logits, lambda x: F.exp((x - max_logit) / temperature) * max_prob
    )


def decode_emotion(
    logits: Column, temperature: float = TEMPERATURE
) -> dict[str, Column]:
    """Return the ``emotion_label``, ``confidence`` (two decimals) and ``failed`` columns.

    Missing or non-finite logits are marked as failed and produce the fallback values.
    """
    failed = ~all_finite(logits)
    confidence = F.bround(max_softmax_probability(logits, temperature), 2)
    return {
        "emotion_label": F.when(failed, FALLBACK_EMOTION).otherwise(
            top_emotion(logits)
        ),
        "confidence": F.when(failed, 0.0).otherwise(confidence),
        "failed": failed,
    }


def is_scored() -> Column:
    """Check whether an emotion row has a valid prediction, not fallback or corrupt values."""
    confidence = F.col("confidence")
    return F.col("emotion_label").isNotNull() & (confidence > 0) & (confidence <= 1)


def is_fallback() -> Column:
    """Check whether an emotion row marks a rejected or failed segment. Never returns null."""
    return F.col("emotion_label").eqNullSafe(FALLBACK_EMOTION) & F.col(
        "confidence"
    ).eqNullSafe(0)


def is_distress() -> Column:
    """Check whether ``emotion_label`` is in ``DISTRESS_EMOTIONS``."""
    return F.col("emotion_label").isin(*DISTRESS_EMOTIONS)
