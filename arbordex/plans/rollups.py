"""Article counts rolled up the hierarchy and broken down by journal, year, language or qualifier.

Distinct counts are not additive across the hierarchy, so each metric is computed from the articles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    grouping,
    grouping_id,
    posexplode,
    size,
    sort_array,
    when,
)

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.annotations import explode_headings, flatten_headings, is_major
from arbordex.operators.articles import (
    collect_article_branches,
    collect_article_subjects,
    collect_per_article,
)
from arbordex.operators.joins import broadcast_if_small
from arbordex.operators.outlines import explode_outline_nodes, unpivot_outlines
from arbordex.operators.reports import attach_names
from arbordex.operators.subject_graph import transitive_closure
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles for every node: total, major topic and directly indexed."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    entries = vocabulary.lookup(vocabulary.outline_entries())
    headings = flatten_headings(tables.citations).join(entries, "descriptor_ui")
    counts = _count_with_major(headings.withColumn("is_major", is_major()))
    all_node_counts = vocabulary.nodes().join(counts, "tree_number", "left").fillna(0)
    return attach_names(all_node_counts, vocabulary)


def descriptor_graph_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each descriptor's narrower descriptors and rolled-up articles across all positions.

    Unlike a path-based rollup, the traversal can enter a descriptor through one tree position and
    leave through another.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    closure = transitive_closure(vocabulary.broader_links().toDF("source", "target"))
    self_edges = vocabulary.descriptors().select("descriptor_ui", "descriptor_ui")
    reflexive_closure = closure.union(self_edges).toDF("member_ui", "descriptor_ui")
    descendant_counts = reflexive_closure.groupBy("descriptor_ui").agg(
        (count("*") - 1).alias("narrower")
    )
    article_counts = (
        collect_per_article(
            tables.citations, broadcast_if_small(reflexive_closure), "heads"
        )
        .select(explode("heads").alias("descriptor_ui"))
        .groupBy("descriptor_ui")
        .agg(count("*").alias("articles"))
    )
    return descendant_counts.join(article_counts, "descriptor_ui", "left").fillna(0)


def fractional_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive node weights by splitting each article evenly across its subjects.

    Citations are pre-aggregated to one weight per descriptor before joining the hierarchy.
    """
    tables = Tables(spark, data_dir)
    descriptor_weights = (
        collect_article_subjects(tables.citations, tables.vocabulary)
        .withColumn("descriptor_ui", explode("descriptors"))
        .groupBy("descriptor_ui")
        .agg(F.sum(1 / size("descriptors")).alias("weight"))
    )
    position_weight = col("weight") / size("positions")
    direct_weight = when(
        col("tree_number") == col("position"), position_weight
    ).otherwise(0.0)
    return (
        descriptor_weights.join(tables.vocabulary.entries(), "descriptor_ui")
        .withColumn("position", explode("positions"))
        .withColumn("tree_number", explode(paths.ancestors("position")))
        .groupBy("tree_number")
        .agg(
            F.sum(direct_weight).alias("own_weight"),
            F.sum(position_weight).alias("total_weight"),
        )
    )


def subject_qualifier_breakdown(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Count articles for each node below `root` by qualifier (the aspect a heading covers)."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    valid_qualifiers = F.filter(
        "qualifiers", lambda qualifier: qualifier["qualifier_ui"].isNotNull()
    )
    heading_qualifiers = (
        explode_headings(tables.citations)
        .select("pmid", "heading.*")
        .join(vocabulary.lookup(vocabulary.outline_entries(root)), "descriptor_ui")
        .withColumn("qualifier", explode_outer(valid_qualifiers))
        .withColumn("qualifier_ui", col("qualifier.qualifier_ui"))
        .withColumn("is_major", is_major() | is_major("qualifier.major_topic"))
    )
    return _count_with_major(heading_qualifiers, root, by=["qualifier_ui"]).drop(
        "direct_articles"
    )


def journal_subject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journal's article share per branch and its ratio to the all-journal share."""
    counts = _branch_counts(Tables(spark, data_dir), "journal_id")
    counts = materialize(counts.filter(col("journal_id").isNotNull()))
    grand_total = counts.agg(F.sum("first_articles")).scalar()
    branch_totals = counts.groupBy("branch").agg(
        F.sum("articles").alias("branch_articles")
    )
    journal_total = F.sum("first_articles").over(Window.partitionBy("journal_id"))
    specialization = col("share") / (col("branch_articles") / grand_total)
    return (
        counts.withColumn("share", col("articles") / journal_total)
        .join(broadcast_if_small(branch_totals), "branch")
        .select(
            "journal_id",
            "branch",
            "articles",
            "share",
            specialization.alias("specialization"),
        )
    )


def branch_year_language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles by branch, year and language, including all subtotals.

    total_level is the grouping id: it adds 4 for a total over branches, 2 over years and 1 over
    languages.
    """
    counts = _branch_counts(Tables(spark, data_dir), "pub_year", "lang")
    is_all_branches = grouping("branch") == 1
    article_count = when(is_all_branches, F.sum("first_articles")).otherwise(
        F.sum("articles")
    )
    return (
        counts.cube("branch", "pub_year", "lang")
        .agg(
            grouping_id().cast("int").alias("total_level"),
            article_count.alias("articles"),
        )
        .select("total_level", "branch", "pub_year", "lang", "articles")
    )


def _count_with_major(
    entries: DataFrame, root: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count total, major and direct articles per node from (pmid, entry, is_major) rows."""
    outlines = entries.groupBy("pmid", *by).agg(
        sort_array(collect_set("entry")).alias("whole"),
        sort_array(collect_set(when(col("is_major"), col("entry")))).alias("major"),
    )
    nodes = explode_outline_nodes(unpivot_outlines(outlines, "whole", "major"), root)
    is_full_outline = col("kind") == "whole"
    return nodes.groupBy("tree_number", *by).agg(
        count_if(is_full_outline).alias("articles"),
        count_if(~is_full_outline).alias("major_articles"),
        count_if(is_full_outline & col("is_position")).alias("direct_articles"),
    )


def _branch_counts(tables: Tables, *attributes: str) -> DataFrame:
    """Count articles grouped by branch and the given attribute columns.

    first_articles counts each article only in its first branch, so summing it across branches
    gives a distinct count without another pass over the data.
    """
    return (
        collect_article_branches(
            tables.citations, tables.vocabulary, attributes=attributes
        )
        .select(*attributes, posexplode("branches").alias("branch_no", "branch"))
        .groupBy("branch", *attributes)
        .agg(
            count("*").alias("articles"),
            count_if(col("branch_no") == 0).alias("first_articles"),
        )
    )
