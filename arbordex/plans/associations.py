"""Analyses of the descriptor co-occurrence graph."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
)

from arbordex.functions.paths import DEFAULT_OTHER_ROOT, DEFAULT_ROOT
from arbordex.functions.statistics import exact_product
from arbordex.operators.baskets import Baskets
from arbordex.operators.pairs import explode_pairs_between
from arbordex.operators.ranking import top_per_group
from arbordex.operators.subject_graph import (
    add_reverse_edges,
    connected_components,
    weighted_page_rank,
)
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize

_EDGE_NAMES = {"descriptor_a": "source", "descriptor_b": "target"}


def descriptor_cooccurrence(
    spark: SparkSession, data_dir: str, min_articles: int = 3
) -> DataFrame:
    """Return co-occurring descriptor pairs with their lift (observed / expected article count)."""
    baskets = _load_baskets(spark, data_dir)
    expected = col("articles_a") / baskets.total * col("articles_b")
    return baskets.pair_counts(min_articles).withColumn(
        "lift", col("articles") / expected
    )


def frequent_descriptor_sets(
    spark: SparkSession, data_dir: str, one_in: int = 1000, min_articles: int = 3
) -> DataFrame:
    """Return frequent itemsets of three or four descriptors, with minimum support 1 / `one_in`."""
    baskets = _load_baskets(spark, data_dir)
    min_count = max(math.ceil(baskets.total / one_in), min_articles)
    itemsets = baskets.frequent_sets(min_count, max_size=4).filter(
        size("descriptors") >= 3
    )
    return itemsets.select(
        array_join("descriptors", " ").alias("descriptors"),
        size("descriptors").alias("set_size"),
        "articles",
        (col("articles") / baskets.total).alias("support"),
    )


def subject_centrality(
    spark: SparkSession, data_dir: str, min_articles: int = 2
) -> DataFrame:
    """Compute each descriptor's PageRank, with edges weighted by co-occurrence count."""
    baskets = _load_baskets(spark, data_dir)
    pairs = baskets.pair_counts(min_articles).withColumnsRenamed(_EDGE_NAMES)
    edges = pairs.select("source", "target", col("articles").alias("weight"))
    ranked = weighted_page_rank(edges, baskets.vocabulary)
    return ranked.withColumnRenamed("vertex", "descriptor_ui")


def subject_clusters(
    spark: SparkSession, data_dir: str, min_articles: int = 3, min_overlap: float = 0.1
) -> DataFrame:
    """Cluster descriptors as connected components of pairs with Jaccard index >= `min_overlap`."""
    baskets = _load_baskets(spark, data_dir)
    union_size = col("articles_a") + col("articles_b") - col("articles")
    edges = baskets.pair_counts(min_articles).filter(
        col("articles") / union_size >= min_overlap
    )
    components = connected_components(edges.withColumnsRenamed(_EDGE_NAMES))
    components = components.withColumnRenamed("vertex", "descriptor_ui")
    return (
        baskets.descriptor_counts.join(components, "descriptor_ui", "left")
        .select(
            "descriptor_ui", coalesce("component", "descriptor_ui").alias("cluster_ui")
        )
        .withColumn("cluster_size", count("*").over(Window.partitionBy("cluster_ui")))
    )


def indirect_subject_links(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    other_root: str = DEFAULT_OTHER_ROOT,
    min_articles: int = 2,
    min_lift: int = 2,
    limit: int = 10,
) -> DataFrame:
    """Find descriptor pairs across two subtrees that never co-occur, ranked by bridge count.

    A bridge is a common neighbour: a third descriptor that is associated with both.
    """
    baskets = _load_baskets(spark, data_dir)
    vocabulary = baskets.vocabulary
    observed = exact_product("articles", lit(baskets.total))
    is_associated = (col("articles") >= min_articles) & (
        observed >= exact_product(col("articles_a") * min_lift, "articles_b")
    )
    pairs = baskets.pair_counts(1).withColumnsRenamed(_EDGE_NAMES)
    pairs = materialize(
        pairs.select("source", "target", is_associated.alias("is_associated"))
    )

    def group_by_bridge(subtree_root: str, output_col: str) -> DataFrame:
        members = vocabulary.lookup(vocabulary.descriptors(subtree_root).toDF("source"))
        edges = add_reverse_edges(pairs.filter("is_associated")).join(
            members, "source", "left_semi"
        )
        return (
            edges.groupBy("target")
            .agg(collect_list("source"))
            .toDF("bridge", output_col)
        )

    keys = ["source_ui", "target_ui"]
    bridged = group_by_bridge(root, keys[0]).join(
        group_by_bridge(other_root, keys[1]), "bridge"
    )
    cooccurring = add_reverse_edges(pairs).select("source", "target").toDF(*keys)
    candidates = (
        explode_pairs_between(bridged, *keys)
        .filter(col("source_ui") != col("target_ui"))
        .groupBy(*keys)
        .agg(count("*").alias("bridges"), F.min("bridge").alias("first_bridge"))
        .join(cooccurring, keys, "left_anti")
    )
    top_links = top_per_group(
        candidates, ["source_ui"], [desc("bridges"), "target_ui"], limit
    )
    return top_links.select(
        "source_ui", "place", "target_ui", "bridges", "first_bridge"
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    tables = Tables(spark, data_dir)
    return Baskets.of(tables.citations, tables.vocabulary)
