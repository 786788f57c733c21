"""Schemas of the input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEGMENTS = build_schema(
    audio_filename=StringType(),
    speaker=StringType(),
    text=StringType(),
    start_sec=DoubleType(),
    end_sec=DoubleType(),
    created_at=TimestampNTZType(),
)

# Default values, used only when a column is missing from the segments table.
SEGMENT_DEFAULTS = {"speaker": "PROVIDER", "text": "", "created_at": None}

RECORDINGS = build_schema(
    file_name=StringType(),
    modified_at=TimestampNTZType(),
    byte_length=LongType(),
    audio_bytes=BinaryType(),
)

EMOTIONS = build_schema(
    audio_filename=StringType(),
    speaker=StringType(),
    text=StringType(),
    start_sec=FloatType(),
    end_sec=FloatType(),
    emotion_label=StringType(),
    confidence=FloatType(),
    processing_timestamp=StringType(),
)

INSIGHTS = build_schema(
    file_name=StringType(),
    overall_sentiment=StringType(),
    provider_sentiment=StringType(),
    patient_sentiment=StringType(),
    call_topic=StringType(),
    issue_resolved=StringType(),
    billing_mentioned=StringType(),
    raw_llm_response=StringType(),
    call_date=DateType(),
    provider_id=StringType(),
)

INSIGHTS_WITHOUT_BILLING = StructType(
    [f for f in INSIGHTS if f.name != "billing_mentioned"]
)

REGISTRY = build_schema(
    file_name=StringType(),
    call_ts=TimestampNTZType(),
    op_id=StringType(),
    duration_sec=IntegerType(),
    registered_at=TimestampNTZType(),
)

REGISTRY_DEFAULTS = {"duration_sec": None, "registered_at": None}

RESPONSES = build_schema(
    response_id=LongType(),
    file_name=StringType(),
    responded_at=TimestampNTZType(),
    response_text=StringType(),
)

SCORES = build_schema(
    score_id=LongType(),
    audio_filename=StringType(),
    speaker=StringType(),
    start_sec=DoubleType(),
    end_sec=DoubleType(),
    scored_at=TimestampNTZType(),
    logits=ArrayType(FloatType()),
    embedding=ArrayType(FloatType()),
    reviewed_label=StringType(),
)

BURSTS = build_schema(
    audio_filename=StringType(),
    first_created=TimestampNTZType(),
    last_created=TimestampNTZType(),
    n_segments=LongType(),
    reopened=BooleanType(),
    batch_id=LongType(),
)

REVIEWS = build_schema(
    file_name=StringType(),
    reviewed_topic=StringType(),
    needed_follow_up=BooleanType(),
)

EMOTION_WEIGHTS = build_schema(
    class_index=LongType(),
    bias=DoubleType(),
    w_level=DoubleType(),
    w_rms=DoubleType(),
    w_slope=DoubleType(),
)

CUE_WORDS = build_schema(
    word=StringType(), cue_kind=StringType(), cue_value=StringType()
)
