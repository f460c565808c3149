"""Views of the vocabulary hierarchy and comparisons between editions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
)

from arbordex.functions import paths
from arbordex.operators.articles import collect_per_article
from arbordex.operators.outlines import count_node_changes
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, descriptors, tree numbers and positions as a sanity check before a run."""
    return Tables(spark, data_dir).vocabulary.size()


def descriptor_closure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a closure table of descriptor positions and their ancestors for downstream tools."""
    positions = (
        Tables(spark, data_dir).vocabulary.positions().toDF("descriptor_ui", "position")
    )
    closure = (
        positions.withColumn("tree_number", explode(paths.ancestors("position")))
        .groupBy(
            "descriptor_ui", "tree_number", paths.depth("tree_number").alias("depth")
        )
        .agg(
            bool_or(col("tree_number") == col("position")).alias("is_position"),
            count("*").cast("int").alias("positions"),
        )
    )
    return Store.at(spark, location, "closure").publish("descriptor_closure", closure)


def node_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node's name, parent and subtree size, exposing unnamed nodes and name conflicts."""
    vocabulary = Tables(spark, data_dir).vocabulary
    nodes = vocabulary.nodes().toDF("node")
    relative_depth = paths.depth("node") - paths.depth("tree_number")
    subtree_sizes = (
        nodes.withColumn(
            "tree_number", explode(array_remove(paths.prefixes("node"), ""))
        )
        .groupBy("tree_number")
        .agg(
            count_if(relative_depth == 1).alias("children"),
            count_if(relative_depth > 0).alias("descendants"),
        )
    )
    node_metadata = vocabulary.lines.groupBy("tree_number").agg(
        max_by("descriptor_name", "line_no").alias("node_name"),
        max_by("descriptor_ui", "line_no").alias("descriptor_ui"),
        count_distinct("descriptor_name").cast("int").alias("distinct_names"),
    )
    return subtree_sizes.join(node_metadata, "tree_number", "left").select(
        "tree_number",
        paths.parent("tree_number").alias("parent"),
        "node_name",
        "descriptor_ui",
        coalesce("distinct_names", lit(0)).alias("distinct_names"),
        "children",
        "descendants",
    )


def vocabulary_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptors added, retired, moved or renamed in the next edition."""
    tables = Tables(spark, data_dir)
    old = tables.vocabulary.entries().toDF("descriptor_ui", "old_name", "old_positions")
    new = tables.next_vocabulary.entries().toDF(
        "descriptor_ui", "new_name", "new_positions"
    )

    def count_difference(left: str, right: str) -> Column:
        return size(array_except(coalesce(left, array()), coalesce(right, array())))

    change_kind = (
        when(col("old_positions").isNull(), "added")
        .when(col("new_positions").isNull(), "retired")
        .when(col("old_positions") != col("new_positions"), "moved")
        .when(~col("old_name").eqNullSafe(col("new_name")), "renamed")
    )
    diff = old.join(new, "descriptor_ui", "full").select(
        "descriptor_ui",
        change_kind.alias("change_kind"),
        "old_name",
        "new_name",
        count_difference("new_positions", "old_positions").alias("positions_added"),
        count_difference("old_positions", "new_positions").alias("positions_removed"),
    )
    return diff.filter(col("change_kind").isNotNull())


def vocabulary_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that would gain or lose articles under the next edition.

    Both editions are merged into one lookup, so the catalogue is scanned and shuffled only once.
    """
    tables = Tables(spark, data_dir)
    old = tables.vocabulary
    new = tables.next_vocabulary
    old_entries = old.outline_entries().withColumn("old", lit(True))
    new_entries = new.outline_entries().withColumn("new", lit(True))
    entries = old_entries.join(new_entries, ["descriptor_ui", "entry"], "full")
    entries = entries.select("descriptor_ui", struct("entry", "old", "new"))
    combined = Vocabulary(old.lines.unionByName(new.lines))
    articles = collect_per_article(
        tables.citations, combined.lookup(entries), "entries"
    ).select(
        F.filter("entries", lambda entry: entry["old"])["entry"].alias("old"),
        F.filter("entries", lambda entry: entry["new"])["entry"].alias("new"),
    )
    return count_node_changes(articles).filter(col("gained") + col("lost") > 0)
