"""Queries over transcripts and text model responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.functions.answers import INSIGHT_FIELDS, ParseRule
from callsight.models.keywords import KeywordModel
from callsight.operators import transcripts
from callsight.operators.asking import analyze_calls, analyze_windows
from callsight.operators.billing import find_billing_mentions, get_billing_terms
from callsight.operators.insights import parse_logged_responses
from callsight.plans.insight_job import ANSWER_COLUMNS
from callsight.plans.intake import validate_segments
from callsight.plans.requests import export_requests, read_requests
from callsight.sources.inputs import Dataset
from callsight.sources.workspace import Workspace

SEGMENT_TEXT_LIMIT = 3000


def call_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each call's segments into one transcript in chronological order."""
    return transcripts.build_transcripts(Dataset(spark, data_dir).transcript_segments())


def transcripts_with_text_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transcripts with segment text truncated to the limit, and report truncation counts."""
    segments = Dataset(spark, data_dir).transcript_segments()
    truncated = transcripts.build_transcripts(segments, max_text=SEGMENT_TEXT_LIMIT)
    return truncated.select("audio_filename", "transcript", "n_cut", "chars_cut")


def transcript_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transcripts at line boundaries into windows that fit a text model's context."""
    return transcripts.build_transcript_windows(
        Dataset(spark, data_dir).transcript_segments()
    )


def emotion_annotated_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transcripts with each line annotated with its detected emotion."""
    dataset = Dataset(spark, data_dir)
    return transcripts.build_annotated_transcripts(
        dataset.transcript_segments(), dataset.emotion_history()
    )


def call_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text model prompt for each call and its length in characters."""
    prompts = transcripts.build_prompts(call_transcripts(spark, data_dir)).drop(
        "n_lines"
    )
    return prompts.withColumn("n_chars", F.length("prompt").cast("long"))


def keyword_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword model's sentiment, topic, resolution and billing fields for each call."""
    dataset = Dataset(spark, data_dir)
    model = KeywordModel.from_table(dataset.cue_words())
    return analyze_calls(dataset.transcript_segments(), model).select(ANSWER_COLUMNS)


def hosted_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hosted model requests for pending calls to files and read them back."""
    dataset = Dataset(spark, data_dir)
    requests_dir = Workspace(spark).path("requests")
    inputs = (
        dataset.transcript_segments(),
        dataset.insight_history(),
        dataset.model_responses(),
    )
    export_requests(spark, *inputs, requests_dir, model_name="call-insight")
    return read_requests(spark, requests_dir)


def window_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword model insights per transcript window, to track changes over a long call."""
    dataset = Dataset(spark, data_dir)
    model = KeywordModel.from_table(dataset.cue_words())
    insights = analyze_windows(dataset.transcript_segments(), model)
    return insights.select("file_name", "window_index", "n_lines", *INSIGHT_FIELDS)


def insight_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse insight fields from the first single-line pair of braces in each logged response."""
    parsed = parse_logged_responses(
        Dataset(spark, data_dir).model_responses(), ParseRule.FIRST_PAIR
    )
    return parsed.select("response_id", "file_name", *INSIGHT_FIELDS).distinct()


def insight_parse_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse insight fields from each logged response, allowing nested and multi-line JSON."""
    parsed = parse_logged_responses(
        Dataset(spark, data_dir).model_responses(), ParseRule.TOLERANT
    )
    return parsed.select(
        "response_id", "file_name", "parsed", *INSIGHT_FIELDS
    ).distinct()


def billing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that mention insurance or billing, with the matched terms."""
    dataset = Dataset(spark, data_dir)
    mentions = find_billing_mentions(
        dataset.transcript_segments(), get_billing_terms(dataset.cue_words())
    )
    return mentions.drop("text", "created_at")


def segment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transcript segments and return the quarantined rows with their rejection reason."""
    segments = Dataset(spark, data_dir).unchecked("transcript_segments")
    workspace = Workspace(spark)
    accepted_table = workspace.table("accepted")
    quarantine_table = workspace.table("quarantine")
    validate_segments(spark, segments, accepted_table.name, quarantine_table.name)
    return quarantine_table.read()
