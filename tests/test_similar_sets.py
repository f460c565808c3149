"""Check that nearest-set search matches an all-pairs comparison regardless of bucket skew."""

import random
from collections import Counter

import pytest

from arbordex.operators.similar_sets import find_nearest_sets
from tests.helpers import collect_multiset


def dense(rng):
    return [rng.sample(range(12), rng.randint(4, 8)) for _ in range(900)]


def near_copies(rng):
    shared_tokens = list(range(1000, 1006))
    return [
        shared_tokens + rng.sample(range(1000), rng.randint(0, 3)) for _ in range(900)
    ]


def near_copies_of_a_long_set(rng):
    return [rng.sample(range(80), rng.randint(70, 79)) for _ in range(120)]


def scattered(rng):
    token_pools = [rng.sample(range(300), 12) for _ in range(40)]
    return [rng.sample(rng.choice(token_pools), rng.randint(1, 10)) for _ in range(500)]


@pytest.mark.parametrize(
    ("make_sets", "threshold", "bucket_size", "spare_comparisons"),
    [
        (dense, 0.6, 8, 0),
        (dense, 0.6, 8, 10**9),
        (near_copies, 0.6, 16, 0),
        (near_copies_of_a_long_set, 0.6, 16, 0),
        (scattered, 0.6, 64, 0),
        (scattered, 0.3, 3, 0),
    ],
)
def test_nearest_sets_match_brute_force(
    spark, make_sets, threshold, bucket_size, spare_comparisons
):
    sets = list(dict.fromkeys(map(frozenset, make_sets(random.Random(1)))))
    expected = Counter()
    for source_id, source_set in enumerate(sets):
        scored = [
            (-len(source_set & other) / len(source_set | other), i)
            for i, other in enumerate(sets)
        ]
        nearest = sorted(entry for entry in scored if threshold <= -entry[0] < 1)[:3]
        expected.update(
            (source_id, target_id, -neg_jaccard) for neg_jaccard, target_id in nearest
        )
    rows = [(set_id, sorted(tokens)) for set_id, tokens in enumerate(sets)]
    df = spark.createDataFrame(rows, "set_id bigint, tokens array<int>")
    assert (
        collect_multiset(
            find_nearest_sets(df, threshold, 3, bucket_size, spare_comparisons)
        )
        == expected
    )
