"""Column expressions for tokenizing text, building prompts and normalizing model output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# Prompt template: the instruction, followed by the transcript wrapped in a prefix and suffix.
INSTRUCTION = (
    "You are an expert healthcare sentiment analyst. Analyze the transcript between a PROVIDER "
    "(LEFT) and a PATIENT (RIGHT). Extract: Overall Sentiment, Provider Sentiment, Patient "
    "Sentiment, Call Topic, Resolution Status, and if Billing/Insurance was discussed. "
    "Return ONLY a valid JSON object."
)
TRANSCRIPT_PREFIX = "\n\nCONVERSATION:\n"
TRANSCRIPT_SUFFIX = "\n\nReturn JSON."

# Transcript sort order. Lines from the same speaker share a prefix, so they sort by their text.
TRANSCRIPT_SORT_COLUMNS = ["start_sec", "end_sec", "speaker", "line"]


def extract_words(text: Column) -> Column:
    """Tokenize ``text`` into words, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words.

    Tokenization runs first because lowercasing can expand a letter into a letter plus a
    combining mark, which would split the word.
    """
    lowercased = F.lower(F.array_join(extract_words(text), " "))
    return F.array_remove(F.split(lowercased, " "), "")


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Truncate ``text`` to ``max_chars`` characters; ``None`` means no limit."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


def format_transcript_line(speaker: Column, text: Column) -> Column:
    """Format a segment as ``speaker: text``, or return null if either value is null."""
    return F.concat(speaker, F.lit(": "), text)


def prompt(transcript: Column, instruction: str = INSTRUCTION) -> Column:
    """Build the text model prompt for a transcript."""
    return F.concat(
        F.lit(instruction + TRANSCRIPT_PREFIX), transcript, F.lit(TRANSCRIPT_SUFFIX)
    )


def normalize_text(text: Column) -> Column:
    """Lowercase ``text``, collapse whitespace and trim the result."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
