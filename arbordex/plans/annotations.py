"""Table-based annotation and reporting, independent of the batch jobs' file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators import reports
from arbordex.operators.annotations import annotate, attach_nodes, flatten_headings
from arbordex.schemas import with_published_names
from arbordex.sources.tables import Tables


def catalogue_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per heading of each record, with its descriptor and flag."""
    return with_published_names(flatten_headings(Tables(spark, data_dir).citations))


def heading_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heading with its sorted nodes as one string (null for unknown descriptors)."""
    tables = Tables(spark, data_dir)
    expanded = attach_nodes(flatten_headings(tables.citations), tables.vocabulary)
    formatted = expanded.withColumn("tree_numbers", array_join("tree_numbers", " "))
    return with_published_names(formatted)


def catalogue_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue heading and node in its descriptor's closure."""
    tables = Tables(spark, data_dir)
    return with_published_names(annotate(tables.citations, tables.vocabulary))


def catalogue_report(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the descendants of `root` with names, ranked by distinct articles in the catalogue."""
    tables = Tables(spark, data_dir)
    return with_published_names(
        reports.citation_report(tables.citations, tables.vocabulary, root)
    )


def archive_subtree(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the archived annotations for strict descendants of `root`."""
    return with_published_names(
        reports.filter_subtree(Tables(spark, data_dir).archive, root)
    )


def archive_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct article count for each node in the archive."""
    annotations = Tables(spark, data_dir).archive.filter(col("tree_number").isNotNull())
    return with_published_names(reports.count_articles(annotations))


def archive_report(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the descendants of `root` with names, ranked by distinct articles in the archive."""
    tables = Tables(spark, data_dir)
    return with_published_names(
        reports.subtree_report(tables.archive, tables.vocabulary, root)
    )


def annotation_preview(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return up to 100 archive rows from before and after the subtree filter for spot checks."""
    return reports.preview(Tables(spark, data_dir).archive, root)
