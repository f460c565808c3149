"""Overlap metrics between hierarchy nodes, based on shared articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    log,
    sort_array,
)

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_OTHER_ROOT, DEFAULT_ROOT
from arbordex.functions.statistics import exact_product, log10_hypergeometric_tail
from arbordex.operators.articles import (
    collect_article_node_codes,
    article_outlines,
    collect_per_article,
)
from arbordex.operators.crosstab import crosstab
from arbordex.operators.outlines import (
    ROOT_NODE,
    count_articles_per_node,
    explode_outline_nodes,
)
from arbordex.operators.pairs import explode_pairs_between, explode_pairs_within
from arbordex.operators.ranking import assign_codes
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize


def cross_subtree_matrix(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    other_root: str = DEFAULT_OTHER_ROOT,
) -> DataFrame:
    """Return the shared article count and earliest year for node pairs across two subtrees.

    Each pair has one node below `root` and one below `other_root`. Articles with the same node
    set are pre-aggregated before the pairs are generated.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    in_either_subtree = paths.is_descendant("tree_number", root) | paths.is_descendant(
        "tree_number", other_root
    )
    closure = vocabulary.lookup(vocabulary.closure().filter(in_either_subtree))
    node_set_counts = (
        collect_per_article(tables.citations, closure, "nodes", attributes=["pub_year"])
        .groupBy("nodes")
        .agg(count("*").alias("articles"), F.min("pub_year").alias("first_year"))
        .withColumn(
            "node_a", F.filter("nodes", lambda node: paths.is_descendant(node, root))
        )
        .withColumn(
            "node_b",
            F.filter("nodes", lambda node: paths.is_descendant(node, other_root)),
        )
    )
    return (
        explode_pairs_between(node_set_counts, "node_a", "node_b")
        .groupBy("node_a", "node_b")
        .agg(
            F.sum("articles").alias("articles"), F.min("first_year").alias("first_year")
        )
    )


def sibling_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared article count and Jaccard similarity for pairs of sibling nodes.

    This overlap is why article counts are not additive across the hierarchy.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    outlines = materialize(article_outlines(tables.citations, vocabulary))
    node_counts = count_articles_per_node(outlines)
    # Siblings are consecutive in an outline, so comparing adjacent entries finds all of them.
    neighbour = paths.first_segments(
        paths.position("previous_entry"), paths.depth("tree_number")
    )
    sibling_sets = (
        explode_outline_nodes(outlines)
        .filter(paths.branch("previous_entry") == paths.branch("tree_number"))
        .withColumns({"parent": paths.parent("tree_number"), "neighbour": neighbour})
        .filter(paths.parent("neighbour") == col("parent"))
        .withColumn("sibling", explode(array("neighbour", "tree_number")))
        .groupBy("pmid", "parent")
        .agg(sort_array(collect_set("sibling")).alias("siblings"))
        .groupBy("parent", "siblings")
        .agg(count("*").alias("articles"))
    )
    union_count = col("articles_a") + col("articles_b") - col("articles")
    return (
        explode_pairs_within(sibling_sets, "siblings", "node_a", "node_b")
        .groupBy("parent", "node_a", "node_b")
        .agg(F.sum("articles").alias("articles"))
        .join(vocabulary.lookup(node_counts.toDF("node_a", "articles_a")), "node_a")
        .join(vocabulary.lookup(node_counts.toDF("node_b", "articles_b")), "node_b")
        .withColumn("jaccard", col("articles") / union_count)
        .select("parent", "node_a", "node_b", "articles", "jaccard")
    )


def subtree_enrichment(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT, min_articles: int = 3
) -> DataFrame:
    """Find nodes outside the `root` subtree that are over-represented among its articles.

    log10_p comes from a one-sided hypergeometric test, not corrected for multiple testing.
    """
    tables = Tables(spark, data_dir)
    outlines = article_outlines(tables.citations, tables.vocabulary)
    is_under_root = exists("outline", lambda entry: paths.is_descendant(entry, root))
    counts = materialize(
        explode_outline_nodes(
            outlines.withColumn("is_under_root", is_under_root), top=True
        )
        .groupBy("tree_number")
        .agg(
            count("*").alias("articles"),
            count_if("is_under_root").alias("shared_articles"),
        )
    )
    population_size = _get_overall_metric(counts, "articles")
    sample_size = _get_overall_metric(counts, "shared_articles")
    article_count = col("articles")
    shared_count = col("shared_articles")
    is_outside_subtree = ~col("tree_number").isin(
        ROOT_NODE, root
    ) & ~paths.is_descendant("tree_number", root)
    is_enriched = exact_product(shared_count, population_size) > exact_product(
        article_count, sample_size
    )
    return (
        counts.filter(is_outside_subtree & (shared_count >= min_articles) & is_enriched)
        .withColumn(
            "fold", (shared_count / sample_size) / (article_count / population_size)
        )
        .withColumn(
            "log10_p",
            log10_hypergeometric_tail(
                shared_count, article_count, sample_size, population_size
            ),
        )
    )


def descriptor_similarity(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Compute pairwise Resnik similarity for the descriptors in use below `root`.

    Similarity is the information content of the pair's least frequent common node. The result has
    one row per descriptor pair, so it scales with the subtree size, not the number of articles.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    outlines = article_outlines(tables.citations, vocabulary)
    counts = materialize(count_articles_per_node(outlines, root, top=True))
    used_descriptors = tables.citations.select(
        explode("headings.descriptor_ui").alias("descriptor_ui")
    )
    sort_order = ["articles", paths.depth("tree_number").desc(), "tree_number"]
    ranked_nodes = assign_codes(counts, sort_order)
    node_descriptors = (
        vocabulary.closure()
        .join(vocabulary.lookup(ranked_nodes), "tree_number")
        .join(used_descriptors.distinct(), "descriptor_ui")
        .groupBy("code")
        .agg(sort_array(collect_list("descriptor_ui")).alias("descriptors"))
    )
    return (
        explode_pairs_within(
            node_descriptors, "descriptors", "descriptor_a", "descriptor_b"
        )
        .groupBy("descriptor_a", "descriptor_b")
        .agg(F.min("code").alias("code"))
        .join(vocabulary.lookup(ranked_nodes), "code")
        .select(
            "descriptor_a",
            "descriptor_b",
            col("tree_number").alias("common_node"),
            col("articles").alias("node_articles"),
            log(_get_overall_metric(counts, "articles") / col("articles")).alias(
                "similarity"
            ),
        )
    )


def frequent_node_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find cross-branch node pairs that co-occur in at least `min_share` of the articles.

    A pair cannot be more frequent than either node, so only the few frequent nodes are
    cross-tabulated. This is cheap enough that approx_articles holds the exact count.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    counts = materialize(
        count_articles_per_node(
            article_outlines(tables.citations, vocabulary), top=True
        )
    )
    is_frequent = col("articles") / _get_overall_metric(counts, "articles") >= min_share
    frequent_nodes = counts.filter(
        is_frequent & (col("tree_number") != ROOT_NODE)
    ).select("tree_number")
    node_codes = assign_codes(frequent_nodes, ["tree_number"])
    node_sets = collect_article_node_codes(tables.citations, vocabulary, node_codes)
    return (
        crosstab(node_sets, "nodes", "nodes", node_codes.count(), articles=lit(1))
        .filter(is_frequent & (col("code_a") < col("code_b")))
        .join(vocabulary.lookup(node_codes.toDF("node_a", "code_a")), "code_a")
        .join(vocabulary.lookup(node_codes.toDF("node_b", "code_b")), "code_b")
        .filter(paths.branch("node_a") != paths.branch("node_b"))
        .select(
            "node_a", "node_b", col("articles").cast("bigint").alias("approx_articles")
        )
    )


def _get_overall_metric(counts: DataFrame, metric_col: str) -> Column:
    """Return the hierarchy-wide value of `metric_col` as a literal column."""
    root_value = (
        counts.filter(col("tree_number") == ROOT_NODE).agg(F.max(metric_col)).first()[0]
    )
    return lit(root_value).cast("bigint")
