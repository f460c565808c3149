"""Annotate each record's headings with their descriptors' tree nodes and all ancestors.

The records are never shuffled if the vocabulary is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode

from arbordex.operators.vocabulary import Vocabulary

HEADING_COLUMNS = ["pmid", "descriptor_ui", "major_topic"]
ANNOTATION_COLUMNS = [*HEADING_COLUMNS, "tree_number"]


def is_major(flag_col: str = "major_topic") -> Column:
    """Return whether the major-topic flag is exactly 'Y'. The result is never null."""
    return col(flag_col).eqNullSafe("Y")


def explode_headings(citations: DataFrame) -> DataFrame:
    """Explode `headings` into one `heading` struct per row, dropping records with no headings."""
    return citations.withColumn("heading", explode("headings")).drop("headings")


def project_headings(exploded: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, the pmid, and each heading's descriptor and descriptor-level flag."""
    return exploded.select(
        *extra_cols, "pmid", "heading.descriptor_ui", "heading.major_topic"
    )


def flatten_headings(citations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one (*extra_cols, pmid, descriptor_ui, major_topic) row per heading."""
    # Selecting the two fields before the explode lets Spark prune the qualifiers from the scan.
    fields = (
        col("headings")[name].alias(name) for name in ("descriptor_ui", "major_topic")
    )
    pruned = citations.withColumn("headings", arrays_zip(*fields))
    return project_headings(explode_headings(pruned), *extra_cols)


def attach_nodes(headings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each heading's sorted nodes as `tree_numbers`, or null for an unknown descriptor."""
    node_lists = vocabulary.lookup(vocabulary.node_lists())
    joined = headings.join(node_lists, "descriptor_ui", "left")
    return joined.select(*headings.columns, "tree_numbers")


def explode_nodes(headings: DataFrame) -> DataFrame:
    """Return one row per heading and node, dropping headings with no nodes."""
    return headings.withColumn("tree_number", explode("tree_numbers")).drop(
        "tree_numbers"
    )


def annotate(
    citations: DataFrame, vocabulary: Vocabulary, *extra_cols: str
) -> DataFrame:
    """Return one (pmid, descriptor_ui, major_topic, tree_number) row per heading and node.

    Nodes are deduplicated per heading, not per article: two headings with a common ancestor
    produce two rows for it, as does a record that was delivered twice.
    """
    return explode_nodes(
        attach_nodes(flatten_headings(citations, *extra_cols), vocabulary)
    )
