"""Tests that bounded samples respect their size limit and are independent of partitioning."""

from arbordex.llm.sampling import bounded_sample, bounded_sample_per_group
from tests.helpers import collect_multiset


def test_sample_is_capped_at_limit_and_independent_of_partitioning(spark):
    sample = bounded_sample(spark.range(10_000, numPartitions=3), 100).collect()
    assert len(sample) == 100
    assert sample == bounded_sample(spark.range(10_000, numPartitions=7), 100).collect()
    assert bounded_sample(spark.range(60), 100).count() == 60


def test_group_of_identical_rows_is_sampled_once(spark):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS kind", "if(id % 2 = 0, id, 7) AS content"
    )
    assert collect_multiset(bounded_sample_per_group(df, "kind", 50), "kind") == {
        (0,): 50,
        (1,): 1,
    }
