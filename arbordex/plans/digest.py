"""A summary of the literature, built by pruning the hierarchy by article count."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from arbordex.functions import paths
from arbordex.operators.articles import article_outlines
from arbordex.operators.outlines import count_articles_per_node
from arbordex.operators.reports import attach_names
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize, materialize_with_count


def hierarchy_digest(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find hierarchical heavy hitters: the deepest nodes with at least 1 / `one_in` of articles.

    Nodes below the threshold roll up into their parents. own_articles counts the articles a node
    covers through a position that no selected descendant covers, so selection runs bottom-up.
    selected_parent links each row to its nearest selected ancestor.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    outlines, total = materialize_with_count(
        article_outlines(tables.citations, vocabulary)
    )
    min_count = -(-total // one_in)
    # Only the few frequent nodes can be selected, so map each position to the nearest one.
    frequent = materialize(
        count_articles_per_node(outlines).filter(col("articles") >= min_count)
    )
    entries = vocabulary.outline_entries().select("entry").distinct()
    ancestors = _find_nearest_ancestors(entries, "entry", frequent, vocabulary)
    positions = outlines.select("pmid", explode("outline").alias("entry"))
    assignments = positions.join(vocabulary.lookup(ancestors), "entry").select(
        "pmid", "tree_number"
    )
    max_depth = frequent.agg(F.max(paths.depth("tree_number"))).first()[0] or 1
    selected = materialize(
        _select_nodes_bottom_up(
            materialize(assignments), max_depth, min_count, vocabulary
        )
    )

    nodes = selected.select(col("tree_number").alias("node"))
    parents = _find_nearest_ancestors(nodes, "node", selected, vocabulary)
    digest = (
        selected.join(frequent, "tree_number")
        .join(parents.toDF("tree_number", "selected_parent"), "tree_number", "left")
        .select("tree_number", "selected_parent", "own_articles", "articles")
    )
    return attach_names(digest, vocabulary)


def _find_nearest_ancestors(
    df: DataFrame, path_col: str, nodes: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the tree_number of the nearest ancestor in `nodes` for each value of `path_col`."""
    ancestors = df.withColumn("tree_number", explode(paths.proper_prefixes(path_col)))
    matched = ancestors.join(
        vocabulary.lookup(nodes.select("tree_number")), "tree_number"
    )
    return matched.groupBy(path_col).agg(F.max("tree_number").alias("tree_number"))


def _select_nodes_bottom_up(
    assignments: DataFrame, max_depth: int, min_count: int, vocabulary: Vocabulary
) -> DataFrame:
    """Select nodes with at least `min_count` articles per level; roll the rest up to parents."""
    rolled_up, levels = assignments.limit(0), []
    for depth in range(max_depth, 0, -1):
        at_depth = assignments.filter(paths.depth("tree_number") == depth)
        level_rows = materialize(at_depth.unionByName(rolled_up).distinct())
        counts = level_rows.groupBy("tree_number").agg(count("*").alias("own_articles"))
        levels.append(
            counts.filter(
                (col("own_articles") >= min_count) & (col("tree_number") != "")
            )
        )
        unselected = level_rows.join(
            vocabulary.lookup(levels[-1]), "tree_number", "left_anti"
        )
        rolled_up = unselected.withColumn("tree_number", paths.parent("tree_number"))
    return reduce(DataFrame.unionByName, levels)
