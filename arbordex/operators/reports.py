"""Subtree reports: the nodes below a root, with their names, ranked by distinct article count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, count_distinct, desc, lit

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.articles import article_outlines
from arbordex.operators.outlines import count_articles_per_node
from arbordex.operators.vocabulary import Vocabulary

PREVIEW_ROWS = 100


def filter_subtree(annotations: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Keep the rows whose tree_number is a strict descendant of `root`."""
    return annotations.filter(paths.is_descendant("tree_number", root))


def count_articles(annotations: DataFrame) -> DataFrame:
    """Return the exact number of distinct `articles` per tree_number.

    Spark shuffles on (node, article) first, which spreads skewed upper-level nodes across tasks.
    """
    return annotations.groupBy("tree_number").agg(
        count_distinct("pmid").alias("articles")
    )


def attach_names(nodes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Insert node_name after tree_number. Nodes with no name in the vocabulary get null."""
    columns = list(nodes.columns)
    columns.insert(columns.index("tree_number") + 1, "node_name")
    names = vocabulary.lookup(vocabulary.node_names())
    return nodes.join(names, "tree_number", "left").select(*columns)


def report_order() -> list[Column]:
    """Return the report sort order: article count descending, then tree number ascending."""
    return [desc("articles"), asc("tree_number")]


def order_report(report: DataFrame) -> DataFrame:
    """Sort a report for display."""
    return report.orderBy(*report_order())


def preview(
    annotations: DataFrame, root: str = DEFAULT_ROOT, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview annotations before (stage 'input') and after (stage 'subtree') the subtree filter."""
    before = annotations.limit(n_rows).select(lit("input").alias("stage"), "*")
    after = filter_subtree(annotations, root).limit(n_rows)
    return before.unionByName(after.withColumn("stage", lit("subtree")))


def subtree_report(
    annotations: DataFrame, vocabulary: Vocabulary, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Build the ranked (tree_number, node_name, articles) report from stored annotations."""
    counts = count_articles(filter_subtree(annotations, root))
    return order_report(attach_names(counts, vocabulary))


def citation_report(
    citations: DataFrame, vocabulary: Vocabulary, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Build the subtree report directly from citations, expanding only headings in the subtree."""
    counts = count_articles_per_node(
        article_outlines(citations, vocabulary, root), root
    )
    return order_report(attach_names(counts, vocabulary))
