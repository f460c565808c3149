"""Compaction and repair of an append-only annotation archive built with older vocabularies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
)

from arbordex.functions import paths
from arbordex.operators.annotations import (
    ANNOTATION_COLUMNS,
    HEADING_COLUMNS,
    attach_nodes,
    explode_nodes,
)
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.annotation_csv import UNPARSED_LINE, read_annotations_permissive
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize


def compact_archive(store: Store, source: str) -> DataFrame:
    """Deduplicate a CSV annotation directory and publish its valid rows as `annotations`.

    The table is partitioned by branch and sorted by node, so subtree reports skip most other data.
    Invalid rows are written to `quarantined_rows` with their occurrence counts. Returns rows_read,
    rows_kept and articles per branch.
    """
    raw_df = read_annotations_permissive(store.spark, source)
    deduplicated_df = materialize(
        raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    )
    is_valid = (
        col(UNPARSED_LINE).isNull()
        & col("pmid").isNotNull()
        & col("descriptor_ui").isNotNull()
        & col("tree_number").isNotNull()
    )
    valid_df = deduplicated_df.filter(is_valid).withColumn(
        "branch", paths.branch("tree_number")
    )
    sort_keys = ["branch", "tree_number", "pmid"]
    output_df = valid_df.select(*ANNOTATION_COLUMNS, "branch").repartitionByRange(
        *sort_keys
    )
    with store.commit() as commit:
        commit.replace(
            "annotations",
            output_df.sortWithinPartitions(*sort_keys),
            partition_by="branch",
        )
        commit.replace("quarantined_rows", deduplicated_df.filter(~is_valid))
    return valid_df.groupBy("branch").agg(
        F.sum("copies").alias("rows_read"),
        count("*").alias("rows_kept"),
        count_distinct("pmid").alias("articles"),
    )


def repair_archive(
    store: Store, archive_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Reannotate the archived headings with `vocabulary` and publish them as `annotations`.

    The archive retains each article's headings, so the source XML is not needed. Rows missing an
    article or descriptor ID are written to `quarantined_rows`, and headings whose descriptor is no
    longer in the vocabulary to `quarantined_headings`. Returns the added and removed annotations.
    """
    has_required_ids = col("pmid").isNotNull() & col("descriptor_ui").isNotNull()
    stored_nodes_df = (
        archive_df.filter(has_required_ids)
        .groupBy(*HEADING_COLUMNS)
        .agg(collect_set("tree_number").alias("stored_nodes"))
    )
    headings_df = materialize(attach_nodes(stored_nodes_df, vocabulary))
    unmatched_df = headings_df.filter(col("tree_numbers").isNull()).drop("tree_numbers")
    with store.commit() as commit:
        commit.replace(
            "annotations", explode_nodes(headings_df).select(*ANNOTATION_COLUMNS)
        )
        commit.replace("quarantined_rows", archive_df.filter(~has_required_ids))
        commit.replace("quarantined_headings", unmatched_df)

    def build_changes(nodes: Column, change_kind: str) -> DataFrame:
        node = explode(nodes).alias("tree_number")
        return headings_df.select(
            *HEADING_COLUMNS, node, lit(change_kind).alias("change_kind")
        )

    expected_nodes = coalesce("tree_numbers", array())
    added_df = build_changes(array_except(expected_nodes, "stored_nodes"), "add")
    return added_df.unionByName(
        build_changes(array_except("stored_nodes", expected_nodes), "remove")
    )


def archive_reannotation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run `repair_archive` on the annotation archive in a table directory."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, location, "repaired-archive")
    return repair_archive(store, tables.archive, tables.vocabulary)
