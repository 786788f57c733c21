"""Lightweight text model that counts each cue word in a transcript as a vote for its value."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callsight.functions.text import (
    TRANSCRIPT_SUFFIX,
    TRANSCRIPT_PREFIX,
    TRANSCRIPT_SORT_COLUMNS,
    extract_words,
)
from callsight.sources.inputs import read_parameters

MAX_CUE_WORDS = 100_000

# Line prefixes that identify the speaker, matched case-insensitively.
_PROVIDER, _PATIENT = "LEFT: ", "RIGHT: "

# Speech is highly repetitive, so each task caches lookups for this many whitespace-split tokens.
_TOKEN_CACHE_SIZE = 2**16

# (speaker role or None, cue kind, cue value, vote count)
Vote = tuple[str | None, str, str, int]
_VOTE_COLUMNS = ["party", "kind", "value"]


@dataclass(frozen=True)
class KeywordModel:
    """Predicts sentiment and topic by majority, resolution by last vote and billing by any vote."""

    # Maps each lowercase word to its kind (sentiment, topic, resolution or billing) and value.
    cues: Mapping[str, tuple[str, str]]

    def __post_init__(self) -> None:
        if len(self.cues) > MAX_CUE_WORDS:
            raise ValueError(f"the model may have at most {MAX_CUE_WORDS} cue words")

    @classmethod
    def from_table(cls, cue_words: DataFrame) -> "KeywordModel":
        """Build a model from a table with the ``schemas.CUE_WORDS`` schema."""
        rows = read_parameters(cue_words, MAX_CUE_WORDS)
        return cls({row.word: (row.cue_kind, row.cue_value) for row in rows})

    def load(self) -> Callable[[str], str]:
        """Return a function that maps a prompt to its response."""

        @lru_cache(_TOKEN_CACHE_SIZE)
        def find_cues(token: str) -> list[tuple[str, str]]:
            words = (
                "".join(chars)
                for is_word, chars in groupby(token, str.isalpha)
                if is_word
            )
            return [
                self.cues[word] for word in map(str.lower, words) if word in self.cues
            ]

        def extract_votes(prompt: str) -> Iterator[Vote]:
            transcript = prompt.partition(TRANSCRIPT_PREFIX)[2].removesuffix(
                TRANSCRIPT_SUFFIX
            )
            for line in transcript.split("\n"):
                for cues in filter(None, map(find_cues, line.split())):
                    for kind, value in cues:
                        yield _parse_speaker_role(line), kind, value, 1

        return lambda prompt: _build_answer_json(extract_votes(prompt))

    def tally(self, lines: DataFrame) -> DataFrame:
        """Count votes map-side, returning at most three rows per call and cue value."""
        n_lines = F.count_if(F.col("opens_segment") & F.isnotnull("line")).alias(
            "n_lines"
        )
        votes = self._votes(lines).groupBy("audio_filename", *_VOTE_COLUMNS)
        return votes.agg(
            F.max("position").alias("position"), F.count("*").alias("n"), n_lines
        )

    def answer_tallies(self, tallies: DataFrame) -> DataFrame:
        """Build each call's response from its vote counts, matching the prompt-based result."""
        tally = F.struct(
            F.max("position"), *_VOTE_COLUMNS, F.sum("n").alias("n")
        ).alias("tally")
        totals = tallies.groupBy("audio_filename", *_VOTE_COLUMNS).agg(
            tally, F.sum("n_lines").alias("n")
        )

        @F.arrow_udf(StringType())
        def build_responses(calls: pa.Array) -> pa.Array:
            responses = [
                _build_answer_json(
                    (t["party"], t["kind"], t["value"], t["n"]) for t in call
                )
                for call in calls.to_pylist()
            ]
            return pa.array(responses, pa.string())

        return totals.groupBy("audio_filename").agg(
            F.sum("n").alias("n_lines"),
            build_responses(F.sort_array(F.collect_list("tally"))).alias(
                "raw_llm_response"
            ),
        )

    def _votes(self, lines: DataFrame) -> DataFrame:
        """Return one row per cue word occurrence, keeping ``opens_segment`` rows even if unmatched.

        Only resolution votes get a position, because their order matters.
        """
        cue_rows = [
            {"word": word, "kind": k, "value": v} for word, (k, v) in self.cues.items()
        ]
        cue_schema = pa.schema(dict.fromkeys(["word", "kind", "value"], pa.string()))
        cues = lines.sparkSession.createDataFrame(
            pa.Table.from_pylist(cue_rows, cue_schema)
        )

        prefix = F.upper(F.substring("part", 1, len(_PATIENT)))
        party = F.coalesce(
            *[F.when(prefix.startswith(p), p) for p in (_PROVIDER, _PATIENT)]
        )
        position = F.struct(*TRANSCRIPT_SORT_COLUMNS, "part_index", "run_index")
        parts = F.posexplode_outer(F.split("line", "\n")).alias("part_index", "part")
        words = F.posexplode_outer(extract_words(F.col("part"))).alias(
            "run_index", "run"
        )
        return (
            lines.select("*", parts)
            .select("*", words)
            .join(F.broadcast(cues), F.lower("run") == F.col("word"), "left")
            .withColumn(
                "opens_segment",
                F.zeroifnull(F.greatest("part_index", "run_index")) == 0,
            )
            .filter(F.isnotnull("word") | F.col("opens_segment"))
            .withColumn("party", party)
            .withColumn("position", F.when(F.col("kind") == "resolution", position))
        )


def _parse_speaker_role(line: str) -> str | None:
    prefix = line[: len(_PATIENT)].upper()
    return (
        _PATIENT
        if prefix == _PATIENT
        else _PROVIDER if prefix.startswith(_PROVIDER) else None
    )


def _build_answer_json(votes: Iterable[Vote]) -> str:
    """Build a call's single-line JSON response from its votes, given in transcript order."""
    sentiment_scores = Counter()
    topic_counts = Counter()
    resolution = "unknown"
    billing = "false"
    for party, kind, value, n in votes:
        if kind == "sentiment":
            sentiment_scores[party] += n * (
                (value == "positive") - (value == "negative")
            )
        elif kind == "topic":
            topic_counts[value] += n
        elif kind == "resolution":
            resolution = value
        elif kind == "billing":
            billing = "true"
    response = {
        "overall_sentiment": _sentiment_from_score(sentiment_scores.total()),
        "provider_sentiment": _sentiment_from_score(sentiment_scores[_PROVIDER]),
        "patient_sentiment": _sentiment_from_score(sentiment_scores[_PATIENT]),
        "call_topic": min(
            topic_counts,
            key=lambda topic: (-topic_counts[topic], topic),
            default="general",
        ),
        "issue_resolved": resolution,
        "billing": billing,
    }
    # Escape closing braces inside values so that both parse rules find the end of the object.
    return json.dumps(response)[:-1].replace("}", "\\u007d") + "}"


def _sentiment_from_score(score: int) -> str:
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"
