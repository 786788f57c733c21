"""Unsupervised clustering of segments by voice embedding."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import EMOTIONS
from callsight.learning.voice import EMBEDDING_SIZE, has_embedding
from callsight.sources.shared import checkpoint


def cluster_voice_embeddings(scores: DataFrame, k: int = len(EMOTIONS)) -> DataFrame:
    """Return each segment's k-means ``cluster_index`` and its ``distance`` to the centroid.

    Uses ``k`` clusters, or one per distinct embedding if there are fewer than ``k``.
    """
    embeddings = scores.filter(has_embedding()).select(
        "score_id", F.col("embedding").cast("array<double>")
    )
    clustered = _assign_clusters(embeddings, k)
    dimensions = [F.col("embedding")[i] for i in range(EMBEDDING_SIZE)]
    centroids = clustered.groupBy("cluster_index").agg(
        F.array(*map(F.avg, dimensions)).alias("mean")
    )
    distance = F.sqrt(
        sum((value - F.col("mean")[i]) ** 2 for i, value in enumerate(dimensions))
    )
    # The centroids are safe to broadcast because there are at most k rows.
    return clustered.join(F.broadcast(centroids), "cluster_index").select(
        "score_id", "cluster_index", distance.alias("distance")
    )


def _assign_clusters(embeddings: DataFrame, k: int) -> DataFrame:
    """Assign a ``cluster_index`` to each embedding.

    Duplicates are fitted as one weighted point so they cannot dominate centroid initialization.
    """
    embedding_counts = checkpoint(embeddings.groupBy("embedding").count())
    distinct_sample = sorted(
        row.embedding for row in embedding_counts.limit(k + 1).collect()
    )
    if len(distinct_sample) <= k:
        centroids = F.lit(distinct_sample).cast("array<array<double>>")
        cluster_index = F.array_position(centroids, F.col("embedding")).cast("int") - 1
        return embeddings.withColumn("cluster_index", cluster_index)
    features = array_to_vector("embedding")
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster_index", maxIter=25, seed=0
    )
    model = kmeans.fit(embedding_counts.withColumn("features", features))
    return model.transform(embeddings.withColumn("features", features)).drop("features")
