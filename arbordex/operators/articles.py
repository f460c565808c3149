"""Aggregate citation records into articles: one row per pmid, with the headings of all its records.

This takes a single shuffle of one small row per article. Each task partially aggregates its own
records first, and the collected sets are bounded by the vocabulary size, so a heavily skewed pmid
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from arbordex.operators.vocabulary import Vocabulary


def get_latest_records(citations: DataFrame) -> DataFrame:
    """Return the record with the highest pmid_version for each article."""
    latest = max_by(struct(*citations.columns), struct("pmid_version")).alias("newest")
    return citations.groupBy("pmid").agg(latest).select("newest.*")


def get_article_years(citations: DataFrame) -> DataFrame:
    """Return each pmid with the pub_year of its latest version."""
    return citations.groupBy("pmid").agg(
        max_by("pub_year", "pmid_version").alias("pub_year")
    )


def collect_per_article(
    citations: DataFrame,
    values: DataFrame,
    output_col: str,
    attributes: Sequence[str] = (),
    flags: Sequence[str] = (),
    keys: Sequence[str] = ("pmid",),
) -> DataFrame:
    """Map each article's descriptors to values and collect them as the sorted set `output_col`.

    `values` is a two-column (descriptor, value) lookup that already has a broadcast hint if it is
    small enough. `attributes` come from the article's latest version, and each Boolean column in
    `flags` is true if it is true for any record. If either is given, articles with an empty set
    are retained.
    """
    values = values.toDF("descriptor_ui", "value")
    value_set = sort_array(collect_set("value")).alias(output_col)
    if not attributes and not flags:
        exploded = explode("headings.descriptor_ui").alias("descriptor_ui")
        entries = citations.select(*keys, exploded).join(values, "descriptor_ui")
        return entries.groupBy(*keys).agg(value_set)

    # Attach the attributes to each record's first heading, so attributes and values share one scan
    # and one shuffle.
    exploded = posexplode_outer("headings.descriptor_ui").alias(
        "entry_no", "descriptor_ui"
    )
    is_first = coalesce("entry_no", lit(0)) == 0
    record = when(is_first, struct("pmid_version", *attributes)).alias("record")
    latest = F.max("record").alias("newest")
    return (
        citations.select(*keys, "pmid_version", *attributes, *flags, exploded)
        .join(values, "descriptor_ui", "left")
        .filter(is_first | col("value").isNotNull())
        .select(*keys, record, *flags, "value")
        .groupBy(*keys)
        .agg(latest, *(bool_or(flag).alias(flag) for flag in flags), value_set)
        .select(
            *keys,
            *(f"newest.{attribute}" for attribute in attributes),
            *flags,
            output_col,
        )
    )


def collect_article_subjects(
    citations: DataFrame, vocabulary: Vocabulary, **options
) -> DataFrame:
    """Collect each article's known `descriptors`, passing `options` to `collect_per_article`."""
    descriptors = vocabulary.descriptors().withColumn("value", col("descriptor_ui"))
    return collect_per_article(
        citations, vocabulary.lookup(descriptors), "descriptors", **options
    )


def collect_article_branches(
    citations: DataFrame, vocabulary: Vocabulary, **options
) -> DataFrame:
    """Collect each article's top-level `branches`, passing `options` to `collect_per_article`."""
    return collect_per_article(
        citations, vocabulary.lookup(vocabulary.branches()), "branches", **options
    )


def article_outlines(
    citations: DataFrame, vocabulary: Vocabulary, below: str | None = None, **options
) -> DataFrame:
    """Collect each article's `outline` for one subtree or the whole hierarchy.

    See `arbordex.operators.outlines` for the definition of an outline. `options` are passed to
    `collect_per_article`.
    """
    entries = vocabulary.lookup(vocabulary.outline_entries(below))
    return collect_per_article(citations, entries, "outline", **options)


def collect_article_node_codes(
    citations: DataFrame, vocabulary: Vocabulary, codes: DataFrame
) -> DataFrame:
    """Collect each article's node codes as `nodes`, for nodes in the (tree_number, code) lookup."""
    closure = vocabulary.closure().join(vocabulary.lookup(codes), "tree_number")
    return collect_per_article(
        citations, vocabulary.lookup(closure.select("descriptor_ui", "code")), "nodes"
    )


def flag_subtree_membership(
    citations: DataFrame, vocabulary: Vocabulary, root: str
) -> DataFrame:
    """Return every pmid with an `in_subtree` flag, true if it has a descriptor below `root`."""
    members = vocabulary.descriptors(below=root).withColumn("is_member", lit(True))
    return (
        citations.select(
            "pmid", explode_outer("headings.descriptor_ui").alias("descriptor_ui")
        )
        .join(vocabulary.lookup(members), "descriptor_ui", "left")
        .groupBy("pmid")
        .agg((count("is_member") > 0).alias("in_subtree"))
    )
