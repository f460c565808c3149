"""Tests for operators that mitigate skew by distributing hot keys and large arrays across tasks."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from arbordex.operators.crosstab import MAX_MATRIX_CODES, crosstab
from arbordex.operators.joins import Salting, fits_broadcast, join_lookup
from arbordex.operators.pairs import (
    CHUNK_SIZE,
    explode_pairs_between,
    explode_pairs_within,
)
from arbordex.operators.ranking import assign_codes, add_row_numbers, top_per_group
from arbordex.session import BROADCAST_LIMIT_SETTING
from arbordex.storage.article_table import ArticleBatch, ArticleTable
from tests.helpers import collect_multiset, collect_dict, physical_plan, settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 5 != 0, col("id") % 1000)
    return spark.range(N_ROWS).withColumn("key", key)


def max_partition_rows(df):
    return max(collect_multiset(df.select(spark_partition_id())).values())


def test_broadcast_size_check_counts_bytes_of_nested_data(spark):
    def make_nested_df(length):
        return spark.range(10).select(
            array_repeat(struct(lit("x" * 100)), length).alias("a")
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: 10_000}):
        assert fits_broadcast(make_nested_df(2))
        assert not fits_broadcast(make_nested_df(20))


def test_salting_distributes_hot_key_across_partitions(skewed):
    salting = Salting.measure(skewed, ["key"])
    assert max_partition_rows(skewed.repartition(8, "key")) > N_ROWS / 2
    assert (
        max_partition_rows(salting.scatter(skewed).repartition(8, *salting.join_keys))
        < N_ROWS / 4
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(700).select(
        (col("id") % 500).alias("key"), col("id").alias("value")
    )
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert "salt" in physical_plan(joined)
    assert "Broadcast" not in physical_plan(joined)
    assert collect_multiset(joined) == collect_multiset(skewed.join(lookup, "key", how))


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_distributes_hot_pmid_across_partitions(spark, store, skewed):
    def make_batch(*pmids):
        return ArticleBatch(
            spark.createDataFrame([(pmid,) for pmid in pmids], "pmid bigint")
        )

    table = ArticleTable(store, "rows")
    df = skewed.dropna().toDF("id", "pmid")
    with store.commit() as commit:
        table.load(commit, df)
    with store.commit() as commit:
        table.revise(commit, make_batch(1), df.limit(0))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        for result_df, predicate in [
            (table.read(), "pmid != 1"),
            (table.read(make_batch(0, 1, 3)), "pmid IN (0, 3)"),
            (make_batch(3).remove(table.read()), "pmid NOT IN (1, 3)"),
        ]:
            assert collect_multiset(result_df) == collect_multiset(df.filter(predicate))
            assert max_partition_rows(result_df) < N_ROWS / 4


def test_row_numbers_are_consecutive_across_range_partitions(spark, skewed):
    filled_df = skewed.fillna(-1)
    key_counts, expected = Counter(), {}
    for row in sorted(filled_df.collect()):
        key_counts[row.key] += 1
        expected[row.id] = key_counts[row.key]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            collect_dict(add_row_numbers(skewed, ["key"], ["id"], "n"), "id", "n")
            == expected
        )
        codes = assign_codes(spark.range(100), [desc("id")])
    assert collect_dict(codes, "id", "code") == {
        number: 99 - number for number in range(100)
    }


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 2)
    assert "Partial" in physical_plan(top_df)
    assert collect_dict(top_df.filter("key = 0"), "place", "id") == {1: 0, 2: 2}


def test_pairs_within_large_array_are_complete_and_distributed(spark):
    arrays = [[], [1], [1, 2], list(range(CHUNK_SIZE)), list(range(4 * CHUNK_SIZE + 1))]
    df = spark.createDataFrame(
        [(items,) for items in [*arrays, None]], "items array<int>"
    )
    pairs = explode_pairs_within(df, "items", "a", "b")
    expected = Counter(
        pair for items in arrays for pair in itertools.combinations(items, 2)
    )
    assert collect_multiset(pairs) == expected
    assert max_partition_rows(pairs) < expected.total() / 2


def test_pairs_between_arrays_match_cartesian_product(spark):
    rows = [(list(range(CHUNK_SIZE + 1)), [7, 8]), ([], [1]), ([1], [])]
    pairs = explode_pairs_between(
        spark.createDataFrame(rows, "a array<int>, b array<int>"), "a", "b"
    )
    assert collect_multiset(pairs) == Counter(itertools.product(*rows[0]))


@pytest.mark.parametrize("codes", [20, MAX_MATRIX_CODES + 1])
def test_crosstab_matrix_and_pair_strategies_match_brute_force(spark, codes):
    rng = random.Random(0)
    rows = [
        (rng.sample(range(20), n % 5), rng.sample(range(9), n % 4), n)
        for n in range(1, 5000)
    ]
    counts, sums = Counter(), Counter()
    for left, right, value in rows:
        counts.update(itertools.product(left, right))
        sums.update(dict.fromkeys(itertools.product(left, right), value))
    df = spark.createDataFrame(rows, "a array<int>, b array<int>, n int").coalesce(2)
    cells = crosstab(df, "a", "b", codes, rows=lit(1), total=col("n"))
    assert collect_multiset(cells) == Counter(
        (*pair, counts[pair], sums[pair]) for pair in counts
    )
