"""Data quality audits for indexing: data that annotation silently drops, and redundant headings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bool_or,
    col,
    count,
    count_if,
    explode,
    size,
    trim,
)

from arbordex.functions.text import ascii_upper
from arbordex.operators.annotations import flatten_headings, is_major
from arbordex.operators.articles import collect_article_subjects
from arbordex.operators.joins import broadcast_if_small
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize


def unknown_descriptor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report descriptor ids missing from the vocabulary, with usage counts and a likely match."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    known = vocabulary.descriptors()
    unknown = (
        flatten_headings(tables.citations)
        .join(vocabulary.lookup(known), "descriptor_ui", "left_anti")
        .groupBy("descriptor_ui", "pmid")
        .agg(count("*").alias("headings"), bool_or(is_major()).alias("is_major"))
        .groupBy("descriptor_ui")
        .agg(
            F.sum("headings").alias("headings"),
            count("*").alias("articles"),
            count_if("is_major").alias("major_articles"),
        )
    )
    is_normalized_match = ascii_upper(trim("descriptor_ui")) == col("likely_ui")
    return unknown.join(
        vocabulary.lookup(known.toDF("likely_ui")), is_normalized_match, "left"
    )


def indexing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annotation coverage per journal and year, counting unannotated articles by reason."""
    tables = Tables(spark, data_dir)
    has_descriptor_id = array_max("headings.descriptor_ui").isNotNull()
    citations = tables.citations.withColumn("has_ids", has_descriptor_id)
    keys = ["journal_id", "pub_year"]
    articles = collect_article_subjects(
        citations, tables.vocabulary, attributes=keys, flags=["has_ids"]
    )
    has_ids = col("has_ids")
    is_annotated = size("descriptors") > 0
    return (
        articles.groupBy(*keys)
        .agg(
            count("*").alias("articles"),
            count_if(~has_ids).alias("unindexed"),
            count_if(has_ids & ~is_annotated).alias("unknown_only"),
            count_if(is_annotated).alias("annotated"),
        )
        .withColumn("coverage", col("annotated") / col("articles"))
    )


def redundant_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headings already implied by a narrower heading on the same article."""
    tables = Tables(spark, data_dir)
    links = tables.vocabulary.broader_links().toDF("narrower_ui", "descriptor_ui")
    return (
        collect_article_subjects(tables.citations, tables.vocabulary)
        .withColumn("narrower_ui", explode("descriptors"))
        .join(broadcast_if_small(materialize(links)), "narrower_ui")
        .filter(array_contains("descriptors", col("descriptor_ui")))
        .groupBy("pmid", "descriptor_ui")
        .agg(
            count("*").cast("int").alias("narrower_count"),
            F.min("narrower_ui").alias("first_narrower"),
        )
    )
