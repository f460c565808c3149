"""Subject trends by publication year. An article's year is taken from its highest version."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, size, when

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.articles import article_outlines, collect_per_article
from arbordex.operators.joins import join_lookup
from arbordex.operators.outlines import ROOT_NODE, explode_outline_nodes
from arbordex.operators.pairs import explode_pairs_within
from arbordex.operators.ranking import assign_codes, top_per_group
from arbordex.operators.reports import attach_names
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize


def subject_year_trend(
    spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Compute yearly article counts for each node below `root`.

    Includes the share of that year's articles, the year-over-year change and a running total.
    """
    tables = Tables(spark, data_dir)
    nodes = explode_outline_nodes(
        _get_articles_with_year(article_outlines, tables), root, top=True
    )
    counts = nodes.groupBy("tree_number", "pub_year").agg(count("*").alias("articles"))
    article_count = col("articles")
    is_root_node = col("tree_number") == ROOT_NODE
    year_total = F.max(when(is_root_node, article_count)).over(
        Window.partitionBy("pub_year")
    )
    node_window = Window.partitionBy("tree_number").orderBy(
        col("pub_year").cast("bigint")
    )
    prev_year_count = coalesce(
        F.sum(article_count).over(node_window.rangeBetween(-1, -1)), lit(0)
    )
    return (
        counts.withColumn("share", article_count / year_total)
        .filter(~is_root_node)
        .withColumns(
            {
                "year_change": article_count - prev_year_count,
                "running_total": F.sum(article_count).over(node_window),
            }
        )
    )


def emerging_subjects(
    spark: SparkSession,
    data_dir: str,
    last_year: int = 2018,
    period: int = 5,
    min_articles: int = 5,
    limit: int = 10,
) -> DataFrame:
    """Return each branch's fastest-growing nodes between two consecutive `period`-year windows."""
    tables = Tables(spark, data_dir)
    year = col("pub_year")
    articles = (
        _get_articles_with_year(article_outlines, tables)
        .filter(year.between(last_year - 2 * period + 1, last_year))
        .select("outline", (year > last_year - period).alias("is_recent"))
    )
    candidates = (
        explode_outline_nodes(articles)
        .filter(~paths.is_top_level("tree_number"))
        .groupBy("tree_number")
        .agg(
            count_if(~col("is_recent")).alias("earlier_articles"),
            count_if("is_recent").alias("recent_articles"),
        )
        .filter(col("recent_articles") >= min_articles)
        .withColumn(
            "growth", (col("recent_articles") + 1) / (col("earlier_articles") + 1)
        )
    )
    sort_order = [desc("growth"), desc("recent_articles"), "tree_number"]
    branch_candidates = candidates.withColumn("branch", paths.branch("tree_number"))
    top_nodes = top_per_group(branch_candidates, ["branch"], sort_order, limit)
    return attach_names(
        top_nodes.select("branch", "place", *candidates.columns), tables.vocabulary
    )


def article_subject_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each article's subject pairs not seen in any earlier year."""
    num_descriptors = size("descriptors").cast("bigint")
    articles = materialize(
        _get_articles_with_year(_encode_descriptors, Tables(spark, data_dir)).filter(
            num_descriptors > 1
        )
    )
    pair_cols = ["descriptor_a", "descriptor_b"]
    pairs = explode_pairs_within(articles, "descriptors", *pair_cols)
    first_seen_years = materialize(
        pairs.groupBy(*pair_cols).agg(F.min("pub_year").alias("pub_year"))
    )
    new_pair_counts = (
        join_lookup(pairs, first_seen_years, [*pair_cols, "pub_year"], "left_semi")
        .groupBy("pmid")
        .agg(count("*").alias("new_pairs"))
    )
    return (
        articles.select(
            "pmid",
            "pub_year",
            (num_descriptors * (num_descriptors - 1) / 2).cast("bigint").alias("pairs"),
        )
        .join(new_pair_counts, "pmid", "left")
        .fillna({"new_pairs": 0})
        .withColumn("novelty", col("new_pairs") / col("pairs"))
    )


def _encode_descriptors(
    citations: DataFrame, vocabulary: Vocabulary, **options
) -> DataFrame:
    """Collect each article's `descriptors` as integer codes.

    Integer pairs are much cheaper to shuffle than pairs of string ids.
    """
    codes = assign_codes(vocabulary.descriptors(), ["descriptor_ui"])
    return collect_per_article(
        citations, vocabulary.lookup(codes), "descriptors", **options
    )


def _get_articles_with_year(
    aggregate_fn: Callable[..., DataFrame], tables: Tables
) -> DataFrame:
    articles = aggregate_fn(
        tables.citations, tables.vocabulary, attributes=["pub_year"]
    )
    return articles.filter(col("pub_year").isNotNull())
