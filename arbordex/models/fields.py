"""Clusters articles into research fields by running k-means on their subject branches."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, posexplode

from arbordex.operators.articles import collect_article_branches
from arbordex.operators.joins import broadcast_if_small
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize

DEFAULT_NUM_CLUSTERS = 20


def cluster_articles(
    citations: DataFrame, vocabulary: Vocabulary, fields: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return (pmid, cluster_no, distance), using the squared distance to the cluster centroid."""
    articles = materialize(collect_article_branches(citations, vocabulary))
    if articles.isEmpty():
        return articles.select(
            "pmid", lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )
    # Many articles have identical branch sets, so fit on the distinct sets, weighted by count.
    branch_sets = materialize(articles.groupBy("branches").count())
    vectorizer = CountVectorizer(inputCol="branches", outputCol="features").fit(
        branch_sets
    )
    kmeans = KMeans(k=fields, predictionCol="cluster_no", weightCol="count", seed=0)
    model = kmeans.fit(vectorizer.transform(branch_sets))
    assignments = materialize(
        model.transform(vectorizer.transform(articles)).drop("features")
    )
    return _compute_centroid_distances(assignments)


def article_subject_clusters(
    spark: SparkSession, data_dir: str, fields: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Assign each indexed article in `data_dir` to one of up to `fields` clusters (default 20)."""
    tables = Tables(spark, data_dir)
    return cluster_articles(tables.citations, tables.vocabulary, fields)


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each article's squared Euclidean distance to its cluster centroid.

    For a binary vector x, |x - mean|^2 is |mean|^2 plus (1 - 2 * mean[b]) for each branch b of x.
    """
    article_branches = assignments.select(
        "*", posexplode("branches").alias("entry_no", "branch")
    )
    cluster_window = Window.partitionBy("cluster_no")
    centroids = materialize(
        article_branches.groupBy("cluster_no", "branch")
        .agg(
            count("*").alias("holders"), count_if(col("entry_no") == 0).alias("firsts")
        )
        .withColumn("mean", col("holders") / F.sum("firsts").over(cluster_window))
        .withColumn("squared_length", F.sum(col("mean") ** 2).over(cluster_window))
    )
    squared_distance = greatest(
        F.max("squared_length") + F.sum(1 - 2 * col("mean")), lit(0.0)
    )
    return (
        article_branches.join(broadcast_if_small(centroids), ["cluster_no", "branch"])
        .groupBy("pmid", "cluster_no")
        .agg(squared_distance.alias("distance"))
    )
