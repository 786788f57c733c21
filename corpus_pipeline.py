"""Filter, deduplicate, decontaminate and tokenize raw documents for training."""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.byte_pairs import BytePairCodec, encode
from callsight.llm.corpus import read_table, repartition_to_cores
from callsight.llm.decontamination import drop_contaminated
from callsight.llm.near_duplicates import drop_near_duplicates
from callsight.llm.quality_rules import drop_low_quality, select_trusted_docs
from callsight.llm.repeats import RepeatTolerance, ByteRepeatSettings, remove_repeats
from callsight.llm.vocabulary import read_ranks
from callsight.session import build_session
from callsight.sources.shared import get_shared_folder

# The shortest passage of over 50 words is 101 bytes: 51 single letters separated by 50 spaces.
PASSAGES = ByteRepeatSettings(min_bytes=101)
BOILERPLATE_ALLOWANCE = RepeatTolerance(max_words=50, max_bytes=399)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality.

    Null and empty texts are dropped. Null ids and duplicate rows get no special treatment.
    """
    docs = repartition_to_cores(docs)
    return drop_low_quality(
        docs, select_trusted_docs(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Identical rows are reduced to one. Texts without words never count as duplicates, and null ids
    sort last.
    """
    return drop_near_duplicates(repartition_to_cores(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or over 50 words, and update ``n_chars``.

    A passage is a span covered by 101-byte substrings that occur more than once. Every occurrence
    is removed, so duplicate rows lose all their text, and documents left empty are dropped. Texts
    that were already null or empty pass through unchanged.
    """
    deduplicated_df = remove_repeats(
        repartition_to_cores(docs), PASSAGES, BOILERPLATE_ALLOWANCE
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_to_cores(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-pair ``token_ids``, token count and SHA-256 of the decoded tokens.

    Null and empty texts have no tokens.
    """
    encoded = encode(
        repartition_to_cores(docs),
        BytePairCodec.from_ranks(read_ranks()),
        and_decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` for the next stage to read. The default is a new
    subdirectory of ``spark.checkpoint.dir``. Every stage reads full texts and returns an empty
    result for empty input; all but the last preserve their input columns.
    """
    output_dir = output_dir or f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="gets one Parquet table per stage")
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.output)
    n_documents, n_tokens = encoded.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{n_documents} documents with {n_tokens} tokens written to {args.output}")


if __name__ == "__main__":
    main()
