"""Corpus queries, each taking a SparkSession and a dataset folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.byte_pairs import BytePairCodec, encode
from callsight.llm.corpus import read_table, repartition_to_cores
from callsight.llm.decontamination import find_contamination
from callsight.llm.licenses import common_licenses, scan_licenses
from callsight.llm.near_duplicates import find_near_duplicates
from callsight.llm.quality_rules import evaluate_quality, select_trusted_docs
from callsight.llm.repeats import PassageRepeatSettings, find_repeats
from callsight.llm.rule_ensemble import fit_rules, score_quality
from callsight.llm.token_counts import PieceAutomaton, count_tokens
from callsight.llm.toxicity import fit_toxicity, score_toxicity
from callsight.llm.vocabulary import read_ranks


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(_read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict quality probabilities with a rule ensemble, holding out a third of the labels."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    model = fit_rules(docs, _read_labels(spark, folder, "quality").filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict toxicity probabilities with an SVM, holding out a fifth of the labels."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, _read_labels(spark, folder, "toxic").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out, "score", "predicted", "worst_word")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's greedy word-piece tokens using the 50k byte-level vocabulary."""
    return count_tokens(
        _read_documents(spark, folder), PieceAutomaton.from_spaced_pieces(read_ranks())
    )


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_ranks(read_ranks())
    token_ids = F.col("token_ids")
    return encode(_read_documents(spark, folder), codec, and_decode=True).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the full text or notice of common licenses in each document."""
    return scan_licenses(_read_documents(spark, folder), common_licenses(spark))


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's coverage by repeats of 400+ bytes and a digest of the remaining text.

    Repeated passages of over 50 words can be under 400 bytes, so they are reported separately.
    """
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return find_repeats(
        _read_documents(spark, folder), passages=PassageRepeatSettings()
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def quality_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality counts and pass/fail flags, using documents labelled good as trusted text."""
    docs = _read_documents(spark, folder)
    return evaluate_quality(
        docs, select_trusted_docs(docs, read_table(spark, folder, "labels"))
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, folder, "documents"))


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
