"""Subject analyses based on the article citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    size,
    try_divide,
)

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.articles import (
    collect_article_branches,
    collect_article_node_codes,
    article_outlines,
    flag_subtree_membership,
)
from arbordex.operators.citation_graph import (
    get_citing_links,
    join_link_endpoints,
    personalized_page_rank,
    shortest_paths,
)
from arbordex.operators.crosstab import crosstab
from arbordex.operators.joins import join_lookup
from arbordex.operators.outlines import explode_outline_nodes
from arbordex.operators.ranking import assign_codes
from arbordex.operators.reports import attach_names
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize, materialize_step


def linked_article_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of the citing and cited articles' nodes for each citation.

    Low values indicate cross-field citations. Nodes are encoded as integers, deepest first.
    """
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    codes = assign_codes(
        vocabulary.nodes(), [paths.depth("tree_number").desc(), "tree_number"]
    )
    articles = materialize(
        collect_article_node_codes(tables.citations, vocabulary, codes)
    )
    shared = array_intersect("nodes", "ref_nodes")
    overlaps = join_link_endpoints(get_citing_links(tables.links), articles).select(
        "pmid",
        "ref_pmid",
        size(shared).alias("shared_nodes"),
        (size("nodes") + size("ref_nodes") - size(shared)).alias("all_nodes"),
        array_min(shared).alias("code"),
    )
    return (
        overlaps.withColumn("similarity", col("shared_nodes") / col("all_nodes"))
        .join(vocabulary.lookup(codes.toDF("deepest_node", "code")), "code", "left")
        .drop("code")
    )


def branch_citation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations between branches, using full (links) and fractional (weight) counting."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary
    codes = assign_codes(
        vocabulary.branches().select("tree_number").distinct(), ["tree_number"]
    )
    articles = materialize(
        collect_article_node_codes(tables.citations, vocabulary, codes)
    )
    links = join_link_endpoints(get_citing_links(tables.links), articles)
    weight = 1 / size("nodes") / size("ref_nodes")
    return (
        crosstab(
            links, "nodes", "ref_nodes", codes.count(), links=lit(1), weight=weight
        )
        .join(vocabulary.lookup(codes.toDF("from_branch", "code_a")), "code_a")
        .join(vocabulary.lookup(codes.toDF("to_branch", "code_b")), "code_b")
        .select("from_branch", "to_branch", col("links").cast("bigint"), "weight")
    )


def subtree_article_rank(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Score every article by personalized PageRank, seeded with the articles below `root`."""
    articles, links = _build_citation_network(Tables(spark, data_dir), root)
    seeds = articles.filter("in_subtree")
    scores = materialize_step(spark, lambda: personalized_page_rank(links, seeds))
    return articles.join(scores, "pmid", "left").fillna({"score": 0.0})


def subtree_citation_reach(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the articles below `root` and their transitive references, with shortest distances."""
    articles, links = _build_citation_network(Tables(spark, data_dir), root)
    return shortest_paths(links, articles.filter("in_subtree"))


def retraction_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's retracted articles and its articles that cite a retracted one.

    Reports still include retracted articles, so this shows which counts are affected.
    """
    tables = Tables(spark, data_dir)
    links = tables.links
    vocabulary = tables.vocabulary
    notices = links.filter(
        (links.ref_type == "RetractionOf") & (links.pmid != links.ref_pmid)
    )
    retracted = materialize(notices.select("ref_pmid").distinct())
    citing = join_lookup(get_citing_links(links), retracted, ["ref_pmid"], "left_semi")
    articles = (
        article_outlines(tables.citations, vocabulary)
        .join(
            retracted.toDF("pmid").withColumn("is_retracted", lit(True)), "pmid", "left"
        )
        .join(
            citing.select("pmid", lit(True).alias("is_exposed")).distinct(),
            "pmid",
            "left",
        )
    )
    counts = (
        explode_outline_nodes(articles)
        .groupBy("tree_number")
        .agg(
            count("*").alias("articles"),
            count("is_retracted").alias("retracted_articles"),
            count("is_exposed").alias("citing_articles"),
        )
        .filter(col("retracted_articles") + col("citing_articles") > 0)
    )
    return attach_names(counts, vocabulary)


def field_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each article's citation count by the mean for its branches and publication year.

    Citation rates vary widely by field and year; an impact of 1 is average for any of them. The
    impact is null when no article in the same branches and year is cited.
    """
    tables = Tables(spark, data_dir)
    by_cited_article = get_citing_links(tables.links).groupBy(
        col("ref_pmid").alias("pmid")
    )
    articles = materialize(
        collect_article_branches(
            tables.citations, tables.vocabulary, attributes=["pub_year"]
        )
        .filter(col("pub_year").isNotNull())
        .join(by_cited_article.agg(count("*").alias("citations")), "pmid", "left")
        .fillna({"citations": 0})
    )
    keys = ["branch", "pub_year"]
    memberships = articles.withColumn("branch", explode("branches")).drop("branches")
    means = materialize(memberships.groupBy(*keys).agg(avg("citations").alias("mean")))
    return (
        join_lookup(memberships, means, keys)
        .groupBy("pmid", "pub_year", "citations")
        .agg(avg("mean").alias("expected_citations"))
        .withColumn("impact", try_divide("citations", "expected_citations"))
    )


def _build_citation_network(tables: Tables, root: str) -> tuple[DataFrame, DataFrame]:
    articles = materialize(
        flag_subtree_membership(tables.citations, tables.vocabulary, root)
    )
    links = join_link_endpoints(get_citing_links(tables.links), articles.select("pmid"))
    return articles, materialize(links)
