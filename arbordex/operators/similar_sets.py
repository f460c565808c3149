"""Exact nearest-neighbour search over sets by Jaccard similarity, without comparing all pairs.

Tokens are sorted rarest first. Two similar sets can differ in only a few tokens, so both land in
the bucket keyed by their first shared tokens (prefix filtering). Small buckets are compared
pairwise. Oversized buckets are split repeatedly on the next shared token until they are small
enough.

A split separates only pairs that share no tokens beyond the bucket's prefix. Among those
candidates the smallest sets are the most similar, so comparing each member with the bucket's few
smallest sets recovers any that could be among its nearest neighbours. There are no false negatives.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from arbordex.operators.joins import join_lookup
from arbordex.operators.ranking import top_per_group
from arbordex.operators.subject_graph import add_reverse_edges
from arbordex.session import task_count
from arbordex.storage.workspace import materialize

BUCKET_SIZE = 64
EXTRA_COMPARISON_BUDGET = 1_000_000

# Shuffling one bucket entry costs about as much as this many comparisons.
_COMPARISONS_PER_ENTRY = 16
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_sets(
    sets: DataFrame,
    threshold: float,
    limit: int,
    bucket_size: int = BUCKET_SIZE,
    comparison_budget: int = EXTRA_COMPARISON_BUDGET,
) -> DataFrame:
    """Return (source, target, similarity) for each set's top `limit` neighbours.

    Neighbours must have a similarity of at least `threshold`, and ties go to the smaller set_id.
    `sets` must hold distinct sets, each with a set_id and ascending int `tokens`. The last two
    arguments affect only performance: buckets of more than `bucket_size` sets are split until
    comparing them takes at most `comparison_budget` comparisons per task.
    """
    leaf_dfs, split_dfs = _assign_buckets(
        sets, threshold, bucket_size, comparison_budget
    )
    pairs = _compare_within_buckets(_union(leaf_dfs), threshold, bucket_size)
    if split_dfs:
        pairs = pairs.unionByName(
            _compare_with_smallest(_union(split_dfs), threshold, limit)
        )
    similarity_window = Window.partitionBy("source").orderBy(
        desc("similarity"), "target"
    )
    ranked = pairs.withColumn("place", dense_rank().over(similarity_window))
    return ranked.filter(col("place") <= limit).drop("place").distinct()


def _assign_buckets(
    sets: DataFrame, threshold: float, bucket_size: int, comparison_budget: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the entries of the buckets to compare pairwise and of the split buckets, by level.

    An entry assigns a set to a bucket whose prefix consists of `depth` of the set's first `used`
    tokens. It also carries the bucket size in `members` (oversized buckets only) and its `root`,
    the first-level bucket it descends from.
    """
    n_members = col("members")
    is_over_budget = col("allowance") < 0
    initial = {"bucket": lit(0), "used": lit(0), "allowance": lit(None).cast("double")}
    entries = _extend_prefixes(sets.withColumns(initial), 1, threshold).withColumn(
        "root", col("bucket")
    )
    leaf_dfs = []
    split_dfs = []
    over_budget_roots = []
    while True:
        oversized = materialize(
            _find_oversized_buckets(entries, threshold, bucket_size)
        )
        entries = join_lookup(
            entries.drop("allowance"), oversized, ["root", "bucket"], "left"
        )
        entries = entries.filter(n_members.isNull() | (n_members > 0))
        n_comparisons = oversized.agg(F.sum(n_members**2)).first()[0] or 0
        if n_comparisons <= comparison_budget * task_count(sets.sparkSession):
            break
        leaf_dfs.append(entries.filter(n_members.isNull()))
        split_dfs.append(materialize(entries.filter(n_members.isNotNull())))
        over_budget_roots.append(oversized.filter(is_over_budget).select("root"))
        entries = _extend_prefixes(
            split_dfs[-1].filter(~is_over_budget).drop("members"),
            len(split_dfs) + 1,
            threshold,
        )
    if split_dfs:
        leaf_dfs.append(
            join_lookup(split_dfs[0], _union(over_budget_roots), ["root"], "left_semi")
        )
    return [*leaf_dfs, entries], split_dfs


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _extend_prefixes(entries: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Extend each entry's prefix to `depth` tokens, emitting one entry per candidate next token."""
    size = F.size("tokens")
    max_skipped = floor((1 - threshold) * size + _ROUNDING_TOLERANCE).cast("int")
    next_positions = sequence(col("used") + 1, least(size, max_skipped + depth))
    return (
        entries.filter(col("used") < size)
        .withColumn("used", explode(next_positions))
        .withColumn("bucket", xxhash64("bucket", element_at("tokens", col("used"))))
        .withColumn("depth", lit(depth))
    )


def _find_oversized_buckets(
    entries: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Return each oversized bucket's size (`members`) and remaining root budget (`allowance`).

    `members` is 0 if no member can be the smaller set of a similar pair. A root's split budget is
    the cost of comparing all its members pairwise, which is the fallback once the budget runs out.
    The cap is needed because near-duplicates of a very large set survive exponentially many splits.
    """
    size = F.size("tokens")
    n_members = col("members")
    max_overlap = col("depth") + size - col("used")
    is_viable = bool_or(_jaccard(max_overlap, size, size) >= threshold)
    split_cost = (
        F.sum(n_members).over(Window.partitionBy("root")) * _COMPARISONS_PER_ENTRY
    )
    return (
        entries.groupBy("root", "bucket", "allowance")
        .agg(count("*").alias("members"), is_viable.alias("is_viable"))
        .filter(n_members > bucket_size)
        .withColumn("members", when(col("is_viable"), n_members).otherwise(0))
        .withColumn("allowance", coalesce("allowance", n_members**2) - split_cost)
        .drop("is_viable")
    )


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _compare_within_buckets(
    entries: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Find the similar pairs within each bucket.

    Oversized buckets are hash-partitioned into blocks, with one group per pair of blocks. A pair of
    sets is emitted only from the bucket of its first shared tokens, even if it occurs in others.
    """
    n_blocks = ceil(coalesce("members", lit(1)) / bucket_size).cast("int")
    block_id = pmod(F.hash("set_id"), n_blocks)
    member = struct(
        "set_id",
        F.size("tokens").alias("size"),
        F.slice("tokens", 1, "used").alias("head"),
        F.slice("tokens", col("used") + 1, F.size("tokens")).alias("tail"),
    )
    groups = (
        entries.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .groupBy(
            "bucket", "depth", least(block_id, "block"), greatest(block_id, "block")
        )
        .agg(collect_list(member).alias("members"))
    )

    def similarity(tail_overlap: Column) -> Column:
        return _jaccard(
            col("depth") + tail_overlap, col("left.size"), col("right.size")
        )

    pairs = (
        groups.select(
            "depth", "members", posexplode("members").alias("earlier", "left")
        )
        .withColumn("right", explode(F.slice("members", 1, "earlier")))
        .filter(
            similarity(least(F.size("left.tail"), F.size("right.tail"))) >= threshold
        )
        .withColumn(
            "similarity", similarity(F.size(array_intersect("left.tail", "right.tail")))
        )
        .filter(col("similarity") >= threshold)
        .filter(F.size(array_intersect("left.head", "right.head")) == col("depth"))
        .select("left.set_id", "right.set_id", "similarity")
    )
    return add_reverse_edges(pairs.toDF("source", "target", "similarity"))


def _compare_with_smallest(
    entries: DataFrame, threshold: float, limit: int
) -> DataFrame:
    """Pair each split bucket's members with its smallest sets where they share only the prefix."""
    size, depth = F.size("tokens"), col("depth")
    entries = entries.filter(depth / size >= threshold)
    smallest = top_per_group(entries, ["bucket"], [size, "set_id"], limit + 1).select(
        "bucket", col("set_id").alias("target"), col("tokens").alias("target_tokens")
    )
    return (
        join_lookup(entries, materialize(smallest), ["bucket"])
        .withColumn("similarity", _jaccard(depth, size, F.size("target_tokens")))
        .filter((col("set_id") != col("target")) & (col("similarity") >= threshold))
        .filter(F.size(array_intersect("tokens", "target_tokens")) == depth)
        .select(col("set_id").alias("source"), "target", "similarity")
    )
