"""Find segments that mention insurance or billing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import words
from callsight.functions.values import evaluate_once
from callsight.models.keywords import MAX_CUE_WORDS
from callsight.sources.inputs import read_parameters


def get_billing_terms(cue_words: DataFrame) -> list[str]:
    """Return the billing cue words in sorted order."""
    terms = cue_words.filter(F.col("cue_kind") == "billing").select("word")
    return sorted(row.word for row in read_parameters(terms, MAX_CUE_WORDS))


def find_billing_mentions(segments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return segments containing any of the lowercase ``terms`` as a whole word, without a shuffle.

    ``n_hits`` counts the matches and ``terms`` lists the distinct ones. Few segments mention
    billing, so a regex prefilter limits tokenization to those that could match.
    """
    patterns = ("".join(c if "a" <= c <= "z" else "." for c in term) for term in terms)
    candidates = segments.filter(F.lower("text").rlike("|".join(patterns)))
    hits = evaluate_once(F.filter(words(F.col("text")), lambda word: word.isin(*terms)))
    return (
        candidates.withColumn("hits", hits)
        .filter(F.size("hits") > 0)
        .select(
            *segments.columns,
            F.size("hits").alias("n_hits"),
            F.array_join(F.sort_array(F.array_distinct("hits")), ",").alias("terms"),
        )
    )
