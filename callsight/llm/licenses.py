"""Detect licenses by the digest of their normalized text, using only Spark SQL functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.corpus import row_key, with_join_hint, text_or_empty
from callsight.llm.license_texts import (
    iter_license_names,
    build_notice_templates,
    iter_license_texts,
)

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "organisation": "organization",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

# Both may follow comment markers. A wrapped line that merely begins with "copyright" is kept.
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[])|©|\(c\) *\d{4}).*"
_LIST_NUMBER = r"\d{1,2}[.)] "
_IGNORED_PATTERN = rf"(?md)^[ \t#*/;%!<>-]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return a (``license``, ``text``) catalog of common software and content licenses."""

    def json_literal(values: list, schema: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), schema)

    def create_license_df(pairs: Iterable[tuple[str, str]]) -> DataFrame:
        rows = [{"license": name, "text": text} for name, text in pairs]
        entries = json_literal(rows, "array<struct<license string, text string>>")
        return spark.range(1, numPartitions=1).select(F.inline(entries))

    templates = F.explode(json_literal(build_notice_templates(), "array<string>"))
    notices = create_license_df(iter_license_names()).withColumn("form", templates)
    return create_license_df(iter_license_texts()).union(
        notices.select("license", F.printf("form", "text"))
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document against a catalog of license texts.

    Returns ``doc_id``, ``digest``, ``is_license``, ``has_license`` and ``licenses`` per document.

    ``catalog`` has one ``license`` name and ``text`` per row. Matching ignores case, punctuation,
    spacing, list numbers, copyright lines and spelling variants. ``digest`` is the SHA-256 of the
    full normalized text, and ``is_license`` is true if it matches a catalog entry. Whole paragraphs
    and lines are also looked up, because notices are embedded in longer texts; ``licenses`` holds
    the sorted names of all matches. A mention within a sentence does not match. Only one digest per
    document and the matches are shuffled.

    Null and empty texts never match, and long texts are not truncated. A text listed under several
    names returns all of them. Duplicate rows produce one row, a null id is a valid id, catalog rows
    containing a null are ignored, and empty input gives an empty result.
    """
    named_licenses = catalog.filter(F.col("license").isNotNull())
    license_digests = named_licenses.select(
        "license", _digest(_normalize_license_text()).alias("digest")
    )
    license_digests = license_digests.filter(
        F.col("digest") != _digest(F.lit(""))
    ).distinct()

    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n")).otherwise(
        F.array()
    )
    passages = docs.select(
        row_key().alias("key"), _normalize_license_text().alias("lines")
    ).select(
        "key",
        F.posexplode_outer(F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))),
    )
    passage_digests = passages.select(
        "key",
        (F.col("pos") == 0).alias("entire"),
        _digest(F.col("col")).alias("digest"),
    )
    is_full_text = F.col("entire")
    is_match = F.col("license").isNotNull()
    joined = passage_digests.join(
        with_join_hint(license_digests), "digest", "left"
    ).filter(is_full_text | is_match)
    doc_licenses = joined.groupBy("key").agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.bool_or(is_full_text & is_match).alias("is_license"),
        F.bool_or(is_match).alias("has_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    return doc_licenses.select(
        "key.doc_id", "digest", "is_license", "has_license", "licenses"
    )


def _normalize_license_text() -> Column:
    """Normalize ``text`` to the lowercase letters, digits and line breaks used for matching."""
    stripped_text = F.regexp_replace(F.lower(text_or_empty()), _IGNORED_PATTERN, "")
    normalized = F.regexp_replace(
        F.replace(stripped_text, F.lit(" ")), r"[^\p{L}\p{N}&\n]+", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _digest(text: Column) -> Column:
    return F.sha2(F.replace(text, F.lit("\n")), 256)
