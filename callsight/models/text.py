"""Interfaces for text models, which map a prompt to a text response."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame

from callsight.models.loading import Loadable


@dataclass(frozen=True)
class ExpressionModel:
    """Model defined as a SQL expression over the prompt, such as a platform's LLM function."""

    answer: Callable[[Column], Column]


@runtime_checkable
class LineBasedModel(Protocol):
    """Model that can compute the same response from distributed lines as from a full prompt."""

    def tally(self, lines: DataFrame) -> DataFrame:
        """Aggregate ``with_line`` output into a bounded number of rows per ``audio_filename``."""

    def answer_tallies(self, tallies: DataFrame) -> DataFrame:
        """Merge each call's partial tallies into ``n_lines`` and ``raw_llm_response``."""


TextModel = Callable[[str], str] | Loadable | ExpressionModel
