"""Column expression helpers for numbers, dates and speakers."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` as a new column that is evaluated once per row, even if reused downstream.

    The optimizer inlines a regular column's expression into every filter on it, but does not do so
    through a generator. Use this for expensive expressions: parsing, tokenization, model inference.
    """
    return F.explode(F.array(expr))


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def all_finite(numbers: Column) -> Column:
    """Check that an array is non-empty with no null, NaN or infinite values. Never returns null."""
    min_max_finite = is_finite(F.array_max(numbers)) & is_finite(F.array_min(numbers))
    # array_contains returns null instead of false if there is no match and the array has a null.
    no_nulls = ~F.array_contains(numbers, float("inf"))
    return F.coalesce(min_max_finite & no_nulls, F.lit(False))


def has_finite_times() -> Column:
    """Check whether ``start_sec`` and ``end_sec`` are both finite. Never returns null."""
    both_finite = is_finite(F.col("start_sec")) & is_finite(F.col("end_sec"))
    return F.coalesce(both_finite, F.lit(False))


def is_provider() -> Column:
    """Check whether ``speaker`` is the provider channel, ``LEFT`` (case-insensitive)."""
    return F.col("speaker").rlike(r"(?i)\ALEFT\z")


def is_patient() -> Column:
    """Check whether ``speaker`` is the patient channel, ``RIGHT`` (case-insensitive)."""
    return F.col("speaker").rlike(r"(?i)\ARIGHT\z")


def speaker_role() -> Column:
    """Map ``speaker`` to ``provider`` or ``patient``, or to null if unrecognized."""
    return F.when(is_provider(), "provider").when(is_patient(), "patient")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full ``bigint`` range."""
    return F.call_function("div", dividend, F.lit(divisor))


def share_of_group_total(count_col: str, *group_cols: str) -> Column:
    """Return ``count_col`` as a fraction of its group total. Intended for pre-aggregated data."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date from ``text``, or return null if missing or invalid."""
    return F.regexp_substr(text, F.lit(r"\A\d{4}-\d{2}-\d{2}")).try_cast("date")
