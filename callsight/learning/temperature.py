"""Calibrate the softmax temperature against human labels."""

from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import EMOTIONS, TEMPERATURE
from callsight.reports.model_quality import labelled_logits
from callsight.sources.shared import checkpoint

_LOGIT_GAP_COLUMNS = [f"gap_{emotion}" for emotion in EMOTIONS]
_RELATIVE_TOLERANCE = 1e-9


class _Derivatives(NamedTuple):
    slope: float
    curvature: float


def fit_temperature(
    scores: DataFrame, min_temp: float = 0.1, max_temp: float = 10.0
) -> DataFrame:
    """Return one row with the optimal temperature, its log loss and the loss at the default.

    The loss is convex in the inverse temperature (beta), so a few Newton steps find its minimum.
    Each step runs one aggregation over the labelled rows.
    """
    logits = F.col("logits").cast("array<double>")
    label_index = (
        F.array_position(F.lit(list(EMOTIONS)), F.col("reviewed_label")).cast("int") - 1
    )
    logit_gaps = checkpoint(
        labelled_logits(scores).select(
            *[
                (logits[i] - F.array_max(logits)).alias(gap)
                for i, gap in enumerate(_LOGIT_GAP_COLUMNS)
            ],
            (logits[label_index] - F.array_max(logits)).alias("heard_gap"),
        )
    )
    temperature = _optimize_temperature(logit_gaps, min_temp, max_temp)
    return logit_gaps.agg(
        F.count("*").alias("n_segments"),
        F.max(F.lit(temperature)).alias("temperature"),
        F.avg(_log_loss(1 / temperature)).alias("fitted_loss"),
        F.avg(_log_loss(1 / TEMPERATURE)).alias("default_loss"),
    )


def _optimize_temperature(
    logit_gaps: DataFrame, min_temp: float, max_temp: float
) -> float:
    low, high = 1 / max_temp, 1 / min_temp
    beta = min(max(1 / TEMPERATURE, low), high)
    at_low, at_high, at_beta = _compute_loss_derivatives(logit_gaps, low, high, beta)
    if at_low.slope >= 0:
        return max_temp if at_high.slope > 0 else TEMPERATURE
    if at_high.slope <= 0:
        return min_temp
    last_step = high - low
    while at_beta.slope and high - low > _RELATIVE_TOLERANCE * low:
        low, high = (low, beta) if at_beta.slope > 0 else (beta, high)
        step = at_beta.slope / at_beta.curvature if at_beta.curvature > 0 else high
        if abs(step) <= _RELATIVE_TOLERANCE * beta:
            return 1 / (beta - step)
        # Fall back to bisection if the Newton step leaves the bracket or shrinks too slowly.
        if not low < beta - step < high or abs(step) > last_step / 2:
            step = beta - sqrt(low * high)
        beta, last_step = beta - step, abs(step)
        (at_beta,) = _compute_loss_derivatives(logit_gaps, beta)
    return 1 / beta


def _log_loss(beta: float) -> Column:
    return F.log(
        sum(F.exp(beta * F.col(gap)) for gap in _LOGIT_GAP_COLUMNS)
    ) - beta * F.col("heard_gap")


def _compute_loss_derivatives(
    logit_gaps: DataFrame, *betas: float
) -> list[_Derivatives]:
    """Compute the first and second derivatives of the mean loss at each inverse temperature.

    Both are zero if ``logit_gaps`` is empty.
    """

    def build_moment_sql(power: int) -> str:
        return " + ".join(
            f"exp(inverse * {gap})" + f" * {gap}" * power for gap in _LOGIT_GAP_COLUMNS
        )

    mean = F.col("m1") / F.col("m0")
    mean_square = F.col("m2") / F.col("m0")
    derivatives = (
        logit_gaps.withColumn("inverse", F.explode(F.lit(list(betas))))
        .withColumns(
            {f"m{power}": F.expr(build_moment_sql(power)) for power in range(3)}
        )
        .groupBy("inverse")
        .agg(F.avg(mean - F.col("heard_gap")), F.avg(mean_square - mean * mean))
    )
    derivatives_by_beta = {
        beta: _Derivatives(*values) for beta, *values in derivatives.collect()
    }
    return [derivatives_by_beta.get(beta, _Derivatives(0.0, 0.0)) for beta in betas]
