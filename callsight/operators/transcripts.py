"""Assemble diarized segments into chronologically ordered transcripts.

A transcript is a single string, which Spark limits to 2 GB. ``build_transcript_windows`` has no
such limit and never holds an entire call in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import (
    INSTRUCTION,
    TRANSCRIPT_SORT_COLUMNS,
    truncate_text,
    prompt,
    format_transcript_line,
)
from callsight.functions.values import integer_divide
from callsight.operators.emotions import with_stored_label
from callsight.operators.groups import GroupOps, concat_ordered, apply_per_group
from callsight.operators.joins import semi_join

CALL_KEY = "audio_filename"
WINDOW_CHARS = 4000


def build_transcripts(segments: DataFrame, max_text: int | None = None) -> DataFrame:
    """Build each call's ``transcript`` of ``speaker: text`` lines, along with ``n_lines``.

    Segments without a speaker or text produce no line, and null file names are grouped as one call.
    If ``max_text`` is set, each segment's text is truncated to that many characters; ``n_cut`` and
    ``chars_cut`` count the truncated segments and the characters removed.
    """
    sum_exprs = {}
    if max_text is not None:
        excess_chars = F.greatest(
            F.when(F.isnotnull("line"), F.length("text") - max_text), F.lit(0)
        )
        sum_exprs = {
            "n_cut": (excess_chars > 0).cast("long"),
            "chars_cut": excess_chars.cast("long"),
        }
    lines = with_line(segments, max_text)
    return apply_per_group(
        lines, CALL_KEY, lambda df, calls: assemble_transcripts(df, calls, **sum_exprs)
    )


def build_annotated_transcripts(segments: DataFrame, emotions: DataFrame) -> DataFrame:
    """Build transcripts with ``speaker [emotion]: text`` lines where an emotion is stored."""
    label = F.col("stored_label")
    tag = F.coalesce(F.concat(F.lit(" ["), label, F.lit("]")), F.lit(""))
    line = format_transcript_line(F.concat("speaker", tag), F.col("text"))
    is_tagged = F.isnotnull("line") & label.isNotNull()

    def annotate_and_assemble(df: DataFrame, calls: GroupOps) -> DataFrame:
        labeled_df = with_stored_label(semi_join(df, CALL_KEY, emotions), emotions)
        return assemble_transcripts(
            labeled_df.withColumn("line", line), calls, n_tagged=is_tagged.cast("long")
        )

    return apply_per_group(segments, CALL_KEY, annotate_and_assemble)


def build_transcript_windows(
    segments: DataFrame, window_chars: int = WINDOW_CHARS, max_text: int | None = None
) -> DataFrame:
    """Split transcripts into windows of ``window_chars``, assigning whole lines by start offset."""
    lines = with_line(segments, max_text)
    return apply_per_group(
        lines,
        CALL_KEY,
        lambda df, calls: windows(df.dropna(subset="line"), calls, window_chars),
    )


def build_prompts(transcripts: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Replace the ``transcript`` column with an LLM ``prompt`` built from it."""
    prompts = transcripts.withColumn("prompt", prompt(F.col("transcript"), instruction))
    return prompts.drop("transcript")


def with_line(segments: DataFrame, max_text: int | None = None) -> DataFrame:
    """Add each segment's transcript ``line``, which is null if the speaker or text is missing."""
    text = truncate_text(F.col("text"), max_text)
    return segments.withColumn("line", format_transcript_line(F.col("speaker"), text))


def line_chars() -> Column:
    """Return the length of ``line`` including its newline. A null line counts as 1."""
    return F.zeroifnull(F.length("line")).cast("long") + 1


def assemble_transcripts(
    lines: DataFrame, calls: GroupOps, **sum_exprs: Column
) -> DataFrame:
    """Aggregate ``with_line`` rows per call into ``n_lines``, the given sums and ``transcript``."""
    sum_exprs = {"n_lines": F.isnotnull("line").cast("long"), **sum_exprs}
    aggregated_df = calls.join_lines(lines, TRANSCRIPT_SORT_COLUMNS, sum_exprs)
    return aggregated_df.select(
        CALL_KEY, *sum_exprs, F.col("lines").alias("transcript")
    )


def windows(lines: DataFrame, calls: GroupOps, window_chars: int) -> DataFrame:
    """Aggregate ``with_line`` rows into one ``window_text`` per call and ``window_index``."""
    offsets = calls.running_total(
        lines.select(CALL_KEY, *TRANSCRIPT_SORT_COLUMNS),
        TRANSCRIPT_SORT_COLUMNS,
        line_chars(),
    )
    window_index = integer_divide(F.col("before"), window_chars).alias("window_index")
    return offsets.groupBy(CALL_KEY, window_index).agg(
        F.count("line").alias("n_lines"),
        concat_ordered(F.col("line"), ["before"]).alias("window_text"),
    )
