"""Article retrieval by subject: extracts, saved searches, inverted index and related articles."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
)

from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.annotations import flatten_headings, is_major
from arbordex.operators.articles import collect_article_subjects, get_latest_records
from arbordex.operators.baskets import Baskets
from arbordex.operators.joins import fits_broadcast, join_lookup
from arbordex.operators.ranking import top_per_group
from arbordex.operators.search import SavedSearches
from arbordex.operators.similar_sets import find_nearest_sets
from arbordex.operators.vocabulary import Vocabulary
from arbordex.session import task_count
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

PAGE_SIZE = 1000

_ARTICLES_PER_RANGE = 500_000


def subtree_article_extract(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    location: str | None = None,
) -> DataFrame:
    """Publish the latest record of each article below `root`, with its matching descriptors.

    Articles are selected using only their headings. If the matching ids are small enough to
    broadcast, all other articles are filtered out before their text is shuffled.
    """
    tables = Tables(spark, data_dir)
    citations = tables.citations
    vocabulary = tables.vocabulary
    subtree_descriptors = vocabulary.lookup(vocabulary.descriptors(root))
    matched_articles = materialize(
        flatten_headings(citations)
        .join(subtree_descriptors, "descriptor_ui", "left_semi")
        .groupBy("pmid")
        .agg(
            array_join(sort_array(collect_set("descriptor_ui")), " ").alias(
                "descriptors"
            ),
            bool_or(is_major()).alias("is_major"),
        )
    )
    if fits_broadcast(matched_articles.select("pmid")):
        citations = citations.join(
            broadcast(matched_articles.select("pmid")), "pmid", "left_semi"
        )
    records = get_latest_records(citations).join(matched_articles, "pmid")
    extract = Store.at(spark, location, "extract").publish("articles", records)
    return extract.drop("lang", "abstract_text", "headings")


def subject_search_batch(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the matches of all saved searches, and summarize each search."""
    tables = Tables(spark, data_dir)
    matches = SavedSearches(tables.searches, tables.vocabulary).match(tables.citations)
    summary = (
        Store.at(spark, location, "search-matches")
        .publish("matches", matches)
        .groupBy("search_id")
        .agg(
            count("*").alias("articles"),
            F.min("pmid").alias("first_pmid"),
            F.max("pmid").alias("last_pmid"),
        )
    )
    search_ids = tables.searches.select("search_id")
    return search_ids.join(summary, "search_id", "left").fillna({"articles": 0})


def node_article_index(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    location: str | None = None,
) -> DataFrame:
    """Publish a paginated inverted index from each node to its article ids in ascending order.

    The data is skewed: one node can cover most articles, so no task collects a node's full list.
    Each id range produces one posting list per node, and the cumulative length of the preceding
    lists determines which pages its ids belong to.
    """
    tables = Tables(spark, data_dir)
    postings = materialize(_build_posting_lists(tables.citations, tables.vocabulary))
    join_keys = ["tree_number", "range_no"]
    cumulative_length = F.sum("length").over(
        Window.partitionBy("tree_number").orderBy("range_no")
    )
    offsets = postings.select(
        *join_keys, (cumulative_length - col("length")).alias("offset")
    )

    offset, page = col("offset"), col("page")
    pages = sequence(
        floor(offset / page_size), floor((offset + postings.length - 1) / page_size)
    )
    start = greatest(page * page_size - offset, lit(0))
    fragment = F.slice("pmids", start + 1, (page + 1) * page_size - offset - start)
    index = (
        postings.join(offsets, join_keys)
        .withColumn("page", explode(pages))
        .select("tree_number", (page + 1).alias("page_no"), fragment.alias("fragment"))
        .groupBy("tree_number", "page_no")
        .agg(flatten(sort_array(collect_list("fragment"))).alias("pmids"))
        .select(
            "tree_number",
            "page_no",
            element_at("pmids", 1).alias("first_pmid"),
            element_at("pmids", -1).alias("last_pmid"),
            size("pmids").alias("articles"),
            array_join(col("pmids").cast("array<string>"), " ").alias("pmids"),
        )
    )
    return Store.at(spark, location, "node-index").publish("pages", index)


def _build_posting_lists(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the sorted `pmids` and their `length` for each node and article id range."""
    baskets = Baskets.of(citations, vocabulary)
    num_partitions = max(
        task_count(citations.sparkSession),
        math.ceil(baskets.total / _ARTICLES_PER_RANGE),
    )
    return (
        baskets.articles.repartitionByRange(num_partitions, "pmid")
        .withColumn("range_no", spark_partition_id())
        .withColumn("descriptor_ui", explode("descriptors"))
        .groupBy("descriptor_ui", "range_no")
        .agg(collect_list("pmid").alias("pmids"))
        .join(vocabulary.lookup(vocabulary.closure()), "descriptor_ui")
        .groupBy("tree_number", "range_no")
        .agg(sort_array(array_distinct(flatten(collect_list("pmids")))).alias("pmids"))
        .withColumn("length", size("pmids"))
    )


def related_articles(
    spark: SparkSession,
    data_dir: str,
    min_descriptors: int = 6,
    min_similarity: float = 0.6,
    limit: int = 5,
) -> DataFrame:
    """Find each article's exact nearest neighbours by subject similarity.

    Only articles with at least `min_descriptors` descriptors are considered. Identical subject
    sets are deduplicated before the search. Ties are broken by ascending id, so only the first
    `limit` + 1 articles of a set can be returned as neighbours.
    """
    tables = Tables(spark, data_dir)
    subjects = collect_article_subjects(tables.citations, tables.vocabulary)
    eligible_articles = materialize(
        subjects.filter(size("descriptors") >= min_descriptors)
    )
    article_tokens = materialize(
        Baskets(eligible_articles, tables.vocabulary).rarity_tokens()
    )
    token_sets = materialize(
        top_per_group(article_tokens, ["tokens"], ["pmid"], limit + 1)
        .groupBy("tokens")
        .agg(F.min("pmid").alias("set_id"), collect_list("pmid").alias("first_pmids"))
    )
    nearest_sets = find_nearest_sets(
        token_sets.select("set_id", "tokens"), min_similarity, limit
    )
    self_matches = token_sets.filter(size("first_pmids") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    neighbours = materialize(
        nearest_sets.unionByName(self_matches.toDF("source", "target", "similarity"))
    )
    targets = token_sets.select(col("set_id").alias("target"), "first_pmids")
    set_matches = materialize(
        join_lookup(neighbours, targets, ["target"])
        .join(token_sets.select(col("set_id").alias("source"), "tokens"), "source")
        .select("tokens", "first_pmids", "similarity")
    )
    candidates = (
        join_lookup(article_tokens, set_matches, ["tokens"])
        .select("pmid", explode("first_pmids").alias("related_pmid"), "similarity")
        .filter(col("pmid") != col("related_pmid"))
    )
    return top_per_group(
        candidates, ["pmid"], [desc("similarity"), "related_pmid"], limit
    )
