"""Approximate distinct article counts using HyperLogLog sketches to avoid shuffling article ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13


def approx_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count and approximate distinct article count for each archived node."""
    annotations = Tables(spark, data_dir).archive.select("pmid", "tree_number").dropna()
    estimate = hll_sketch_estimate(hll_sketch_agg("pmid", SKETCH_BITS))
    return annotations.groupBy("tree_number").agg(
        count("*").alias("annotation_rows"), estimate.alias("approx_articles")
    )


def node_sketches(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a mergeable `sketch` of the articles under each tree_number.

    Articles are pre-aggregated per descriptor, so only sketches are rolled up the hierarchy.
    """
    return (
        citations.select(
            "pmid", explode("headings.descriptor_ui").alias("descriptor_ui")
        )
        .groupBy("descriptor_ui")
        .agg(hll_sketch_agg("pmid", SKETCH_BITS).alias("sketch"))
        .join(vocabulary.lookup(vocabulary.closure()), "descriptor_ui")
        .groupBy("tree_number")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_unions(sketches: DataFrame, searches: DataFrame) -> DataFrame:
    """For each search with any_of nodes, count them and estimate the articles in their union."""
    nodes = explode(array_distinct(array_compact("any_of"))).alias("tree_number")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    search_nodes = searches.select("search_id", nodes)
    node_counts = search_nodes.groupBy("search_id").agg(
        count("*").cast("int").alias("nodes")
    )
    matched = search_nodes.join(sketches, "tree_number")
    estimates = matched.groupBy("search_id").agg(estimate.alias("approx_articles"))
    return node_counts.join(estimates, "search_id", "left").fillna(0)


def approx_subtree_unions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish node sketches and estimate saved search result counts from the stored copy alone."""
    tables = Tables(spark, data_dir)
    sketches = node_sketches(tables.citations, tables.vocabulary)
    stored = Store.at(spark, location, "node-sketches").publish("sketches", sketches)
    return estimate_unions(stored, tables.searches)
