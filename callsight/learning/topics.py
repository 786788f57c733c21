"""Unsupervised discovery of recurring topics in call transcripts."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.text import extract_words
from callsight.operators.groups import top_per_group
from callsight.sources.shared import checkpoint, checkpoint_with_metrics


def discover_topics(
    segments: DataFrame, n_topics: int = 16, n_terms: int = 2**18
) -> DataFrame:
    """Return a ``topic_index`` and two distinctive ``keywords`` for each call with a file name.

    Calls are clustered by k-means on L2-normalized TF-IDF vectors. Words are not filtered by length
    or frequency. They are hashed into ``n_terms`` buckets and their counts are log-scaled, which
    bounds the row size for long calls. Both columns are null for calls without words, and for all
    calls if fewer than two contain words.
    """
    call_segments = segments.select(
        F.col("audio_filename").alias("file_name"), "text"
    ).dropna(subset="file_name")
    tokens = call_segments.select(
        "file_name", F.explode(extract_words(F.col("text"))).alias("word")
    )
    word_counts = checkpoint(
        tokens.groupBy("file_name", F.lower("word").alias("word")).count()
    )
    terms = word_counts.withColumn(
        "term", F.pmod(F.hash("word"), n_terms).cast("string")
    )
    bags_of_words, (n_calls,) = checkpoint_with_metrics(
        _build_bags_of_words(terms), F.count("*")
    )
    calls = call_segments.select("file_name").distinct()
    if n_calls < 2:
        return calls.selectExpr(
            "file_name", "int(null) AS topic_index", "string(null) AS keywords"
        )

    vocabulary = sorted(row.term for row in terms.select("term").distinct().collect())
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="terms", outputCol="tf"
        ),
        IDF(inputCol="tf", outputCol="tf_idf"),
        Normalizer(inputCol="tf_idf", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(bags_of_words).transform(bags_of_words)
    vectors = checkpoint(vectors.select("file_name", "features"))
    model = KMeans(k=n_topics, predictionCol="topic_index", maxIter=15, seed=0).fit(
        vectors
    )
    topics = checkpoint(model.transform(vectors).drop("features"))
    topics_with_keywords = topics.join(
        F.broadcast(_extract_topic_keywords(word_counts, topics, n_calls)),
        "topic_index",
    )
    return calls.join(topics_with_keywords, "file_name", "left")


def _build_bags_of_words(terms: DataFrame) -> DataFrame:
    """Collect each call's ``terms``, listing a term with count n a total of 1 + round(log2(n)) times."""
    repeated_terms = F.array_repeat(
        "term", (1 + F.round(F.log2(F.sum("count")))).cast("int")
    )
    per_term = terms.groupBy("file_name", "term").agg(repeated_terms.alias("terms"))
    return per_term.groupBy("file_name").agg(
        F.flatten(F.collect_list("terms")).alias("terms")
    )


def _extract_topic_keywords(
    word_counts: DataFrame, topics: DataFrame, n_calls: int
) -> DataFrame:
    """Return one row per topic with its top two keywords.

    Words are ranked by the share of the topic's calls containing them minus the share of all calls.
    """
    doc_freqs = checkpoint(
        word_counts.join(topics, "file_name").groupBy("topic_index", "word").count()
    )
    overall_shares = doc_freqs.groupBy("word").agg(
        (F.sum("count") / n_calls).alias("overall_share")
    )
    topic_sizes = topics.groupBy("topic_index").agg(F.count("*").alias("size"))
    excess_share = F.col("count") / F.col("size") - F.col("overall_share")
    word_stats = doc_freqs.join(overall_shares, "word").join(
        F.broadcast(topic_sizes), "topic_index"
    )
    top_words = top_per_group(
        word_stats, ["topic_index"], [excess_share.desc(), F.col("word")], 2
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic_index").agg(
        F.array_join(sorted_words, " ").alias("keywords")
    )
