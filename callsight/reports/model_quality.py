"""Acoustic model monitoring: drift, agreement with other models and human labels, calibration."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import (
    EMOTIONS,
    TEMPERATURE,
    is_fallback,
    is_scored,
    top_emotion,
    max_softmax_probability,
)
from callsight.functions.values import (
    all_finite,
    evaluate_once,
    parse_date_prefix,
    share_of_group_total,
    week_start,
)
from callsight.operators.emotions import SEGMENT_KEY, with_stored_label
from callsight.operators.groups import top_per_group

CALIBRATION_SETTINGS = {"raw": 1.0, "scaled": TEMPERATURE}

# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def label_drift(emotions: DataFrame) -> DataFrame:
    """Compute the fallback share and label distribution drift for each processing week.

    ``drift`` is the total variation distance from the previous calendar week.
    """
    label = F.when(is_scored(), F.col("emotion_label"))
    distribution = (
        _with_week_start(emotions)
        .groupBy("week_start", label.alias("label"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_fallback()).alias("n_fallback"),
            F.count(label).alias("n_scored"),
        )
        .withColumn("share", share_of_group_total("n_scored", "week_start"))
    )

    def sum_at_lag(lag_days: int, column: str) -> Column:
        return F.sum(F.when(F.col("age") == lag_days, F.col(column)).otherwise(0))

    with_previous_week = (
        distribution.withColumn("age", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add("week_start", "age").alias("week_start"), "label")
        .agg(
            *[
                sum_at_lag(0, column).alias(column)
                for column in distribution.columns[2:]
            ],
            sum_at_lag(7, "share").alias("share_before"),
        )
    )
    both_weeks_scored = (F.sum("share") > 0) & (F.sum("share_before") > 0)
    distance = F.sum(F.abs(F.col("share") - F.col("share_before"))) / 2
    weekly_metrics = with_previous_week.groupBy("week_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.try_divide(F.sum("n_fallback"), F.sum("n_rows")).alias("fallback_share"),
        F.sum("n_scored").alias("n_scored"),
        F.when(both_weeks_scored, distance).alias("drift"),
    )
    return weekly_metrics.filter(F.col("n_rows") > 0)


def weekly_emotion_calls(emotions: DataFrame) -> DataFrame:
    """Estimate the distinct calls for each emotion, per week and overall (null ``week_start``)."""
    scored = _with_week_start(emotions).filter(
        is_scored() & F.col("audio_filename").isNotNull()
    )
    weekly_sketches = scored.groupBy("emotion_label", "week_start").agg(
        F.count("*").alias("n_segments"),
        F.hll_sketch_agg(F.xxhash64("audio_filename"), _SKETCH_BITS).alias("calls"),
    )
    grouping_sets = [["emotion_label", "week_start"], ["emotion_label"]]
    return weekly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n_segments").alias("n_segments"),
        F.hll_sketch_estimate(F.hll_union_agg("calls")).alias("approx_calls"),
    )


def model_comparison(scores: DataFrame, emotions: DataFrame) -> DataFrame:
    """Cross-tabulate stored labels against a new model's predictions for the same segments."""
    predictions = _with_predicted_label(scores).select(
        *SEGMENT_KEY, F.col("emotion_label").alias("new_label")
    )
    return (
        with_stored_label(predictions, emotions)
        .filter(F.col("stored_label").isNotNull())
        .groupBy(F.col("stored_label").alias("old_label"), "new_label")
        .agg(F.count("*").alias("n_scores"))
        .withColumn("share", share_of_group_total("n_scores", "old_label"))
    )


def model_accuracy(scores: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each of the eight emotions against human labels."""
    actual = F.col("reviewed_label")
    predicted = F.col("predicted")
    confusion_matrix = (
        _with_predicted_label(scores.filter(actual.isin(*EMOTIONS)))
        .groupBy(actual, F.col("emotion_label").alias("predicted"))
        .count()
    )
    cell_label = F.explode(F.array_distinct(F.array(actual, predicted)))
    all_labels = scores.sparkSession.tvf.explode(F.lit(list(EMOTIONS))).toDF(
        "emotion_label"
    )
    cells = confusion_matrix.withColumn("emotion_label", cell_label).unionByName(
        all_labels, True
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = cells.groupBy("emotion_label").agg(
        sum_counts_if(actual == F.col("emotion_label")).alias("n_reviewed"),
        sum_counts_if(predicted == F.col("emotion_label")).alias("n_predicted"),
        sum_counts_if(actual == predicted).alias("n_correct"),
    )
    return counts.withColumns(
        {
            "label_precision": F.try_divide("n_correct", "n_predicted"),
            "label_recall": F.try_divide("n_correct", "n_reviewed"),
            "f1": F.try_divide(
                2 * F.col("n_correct"), F.col("n_predicted") + F.col("n_reviewed")
            ),
        }
    )


def labelled_logits(scores: DataFrame) -> DataFrame:
    """Return the scores that have one finite logit per emotion and a valid human label."""
    has_valid_logits = (F.size("logits") == len(EMOTIONS)) & all_finite(F.col("logits"))
    return scores.filter(has_valid_logits & F.col("reviewed_label").isin(*EMOTIONS))


def confidence_calibration(
    scores: DataFrame, temperatures: Mapping[str, float] = CALIBRATION_SETTINGS
) -> DataFrame:
    """Compare mean confidence with accuracy in ten confidence bins for each named temperature."""
    logits = F.col("logits")
    confidences = F.map_from_arrays(
        F.lit(list(temperatures)),
        F.array(
            *[
                max_softmax_probability(logits, temperature)
                for temperature in temperatures.values()
            ]
        ),
    )
    bin_index = F.least(F.floor(10 * F.round("confidence", 9)), F.lit(9)).cast("int")
    return (
        labelled_logits(scores)
        .withColumn(
            "correct", (top_emotion(logits) == F.col("reviewed_label")).cast("int")
        )
        .select("correct", F.explode(confidences).alias("setting", "confidence"))
        .groupBy("setting", bin_index.alias("bin_index"))
        .agg(
            F.count("*").alias("n_segments"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg("correct").alias("accuracy"),
        )
    )


def audit_sample(scores: DataFrame, per_label: int = 25) -> DataFrame:
    """Return a deterministic sample of unlabelled segments, stratified by predicted emotion.

    ``weight`` is the sampling weight: the number of segments each sampled row represents.
    """
    is_eligible = F.col("reviewed_label").isNull() & F.col("audio_filename").isNotNull()
    candidates = _with_predicted_label(scores.filter(is_eligible)).select(
        "score_id", *SEGMENT_KEY, "emotion_label"
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_label))
    weights = candidates.groupBy("emotion_label").agg(weight.alias("weight"))
    sampling_hash = F.md5(F.col("score_id").cast("string"))
    sampled = top_per_group(candidates, ["emotion_label"], [sampling_hash], per_label)
    return sampled.join(weights, "emotion_label").select(*candidates.columns, "weight")


def _with_predicted_label(scores: DataFrame) -> DataFrame:
    logits = F.col("logits")
    return scores.filter(all_finite(logits)).withColumn(
        "emotion_label", top_emotion(logits)
    )


def _with_week_start(emotions: DataFrame) -> DataFrame:
    week = evaluate_once(week_start(parse_date_prefix(F.col("processing_timestamp"))))
    return emotions.withColumn("week_start", week).filter(
        F.col("week_start").isNotNull()
    )
