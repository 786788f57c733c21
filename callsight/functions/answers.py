"""Parse insight fields from a text model's answer."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each insight column to its key in the model's JSON object.
ANSWER_KEYS = {
    "overall_sentiment": "overall_sentiment",
    "provider_sentiment": "provider_sentiment",
    "patient_sentiment": "patient_sentiment",
    "call_topic": "call_topic",
    "issue_resolved": "issue_resolved",
    "billing_mentioned": "billing",
}
INSIGHT_FIELDS = tuple(ANSWER_KEYS)

# Fields also present in legacy tables that predate the billing flag.
CORE_FIELDS = INSIGHT_FIELDS[:5]
SENTIMENT_FIELDS = INSIGHT_FIELDS[:3]

# Recognized field values; sentiments are ordered from worst to best.
SENTIMENTS = ("negative", "neutral", "positive")
RESOLVED_WORDS = ("true", "yes", "resolved")
UNRESOLVED_WORDS = ("false", "no", "unresolved")
BILLING_WORDS = ("true", "yes")

_ANSWER_JSON_SCHEMA = ", ".join(
    f"{key} STRING" for key in (*ANSWER_KEYS.values(), "malformed")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


class ParseRule(Enum):
    """Regular expressions for locating the JSON object in an answer."""

    # Match the first pair of braces on one line. Nested and multi-line objects are not supported.
    FIRST_PAIR = r"\{.*?\}"
    # Match everything from the first brace. The JSON parser stops at the end of the object.
    TOLERANT = r"(?s)\{.*"


def parse_answer_json(answer: Column, rule: ParseRule) -> Column:
    """Parse the answer's JSON into a struct for ``is_parsed`` and ``extract_answer_fields``."""
    return F.from_json(
        F.regexp_substr(answer, F.lit(rule.value)),
        _ANSWER_JSON_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def is_parsed(json_object: Column) -> Column:
    """Check whether the answer contained a valid JSON object, regardless of its keys."""
    return json_object.isNotNull() & json_object["malformed"].isNull()


def extract_answer_fields(json_object: Column) -> dict[str, Column]:
    """Extract the six insight columns. Non-string values are returned as compact JSON text."""
    is_valid = json_object["malformed"].isNull()
    return {
        column: F.when(is_valid, json_object[key])
        for column, key in ANSWER_KEYS.items()
    }


def has_any_non_null(columns: Sequence[str]) -> Column:
    """Check whether at least one of ``columns`` is non-null."""
    return F.coalesce(*columns).isNotNull()
