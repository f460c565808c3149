"""Distinct article counts per node without a COUNT DISTINCT aggregation.

An article's outline is the sorted array of its tree positions, each with a trailing dot:

    A11.118.   A11.118.637.   A11.251.   C04.

Sorting makes all entries under a node contiguous, so a node is new exactly when the previous entry
is not under it. Comparing each entry with the previous one therefore emits each node once per
article: A11 and A11.118, then A11.118.637, then A11.251, then C04. This deduplicates without a
shuffle or a hash table of (article, node) pairs, which outnumber articles by about sixty to one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    exists,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from arbordex.functions import paths

# Sentinel for the whole hierarchy; no real node has an empty tree number.
ROOT_NODE = ""


def explode_outline_nodes(
    articles: DataFrame, root: str | None = None, top: bool = False
) -> DataFrame:
    """Explode `outline` into one row per distinct tree_number that the article falls under.

    is_position is true if the article is indexed at the node itself, and previous_entry is the
    preceding outline entry. `root` restricts the output to that node's descendants. `top` adds a
    ROOT_NODE row, so the same aggregation also gives the total article count.
    """
    entry = col("entry")
    previous = col("previous_entry")
    levels = _node_depths(entry, root)
    if top:
        levels = when(previous.isNull(), array_prepend(levels, 0)).otherwise(levels)
    node_prefix = concat("tree_number", lit("."))
    return (
        articles.select("*", posexplode("outline").alias("entry_no", "entry"))
        .withColumn("previous_entry", get("outline", col("entry_no") - 1))
        .withColumn(
            "opens_branch", ~paths.branch(entry).eqNullSafe(paths.branch(previous))
        )
        .withColumn("level", explode(levels))
        .withColumn("tree_number", paths.first_segments(entry, col("level")))
        .filter(col("opens_branch") | ~previous.startswith(node_prefix))
        .withColumn("is_position", node_prefix == entry)
        .drop("outline", "entry_no", "entry", "opens_branch", "level")
    )


def _node_depths(entry: Column, root: str | None) -> Column:
    """Return the depths of the non-empty nodes on an entry's path, below `root` if given."""
    max_depth = paths.depth(entry) - 1
    if root is None:
        return sequence(when(entry.startswith("."), 2).otherwise(1), max_depth)
    in_subtree = paths.is_descendant(entry, root) & (entry != f"{root}.")
    return when(in_subtree, sequence(paths.depth(lit(root)) + 1, max_depth)).otherwise(
        array()
    )


def count_articles_per_node(
    articles: DataFrame, root: str | None = None, top: bool = False
) -> DataFrame:
    """Count the distinct `articles` at or below each tree_number, omitting nodes with none."""
    nodes = explode_outline_nodes(articles.select("outline"), root, top)
    return nodes.groupBy("tree_number").agg(count("*").alias("articles"))


def unpivot_outlines(articles: DataFrame, *columns: str) -> DataFrame:
    """Unpivot outline columns into (kind, outline) rows so they can be counted in one pass."""
    outline_map = create_map(
        *(item for column in columns for item in (lit(column), column))
    )
    return articles.select("*", explode(outline_map).alias("kind", "outline")).drop(
        *columns
    )


def count_node_changes(articles: DataFrame, root: str | None = None) -> DataFrame:
    """Count old_articles, new_articles and the articles `gained` and `lost` per tree_number.

    Each article has nullable `old` and `new` outlines. Only entries in their symmetric difference
    can add or remove a node.
    """
    old = coalesce("old", array())
    new = coalesce("new", array())
    outlines = {
        "had": old,
        "added": array_except(new, old),
        "dropped": array_except(old, new),
    }
    kind = col("kind")
    other_outline = (
        when(kind == "added", old).when(kind == "dropped", new).alias("other")
    )
    unpivoted = unpivot_outlines(articles.withColumns(outlines), *outlines)
    node_prefix = concat("tree_number", lit("."))
    is_in_both = exists("other", lambda entry: entry.startswith(node_prefix))
    n_old, n_gained, n_lost = (count_if(kind == name) for name in outlines)
    return (
        explode_outline_nodes(unpivoted.select(kind, "outline", other_outline), root)
        .filter((kind == "had") | ~is_in_both)
        .groupBy("tree_number")
        .agg(n_old, n_old + n_gained - n_lost, n_gained, n_lost)
        .toDF("tree_number", "old_articles", "new_articles", "gained", "lost")
    )
