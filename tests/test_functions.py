"""Tests for the column expressions in arbordex.functions."""

import itertools
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, get, struct, timestamp_micros, unix_micros

from arbordex.functions import paths, statistics, text, times
from tests import brute_force
from tests.helpers import settings


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_ancestors_of_typical_and_edge_case_paths(spark):
    expected = {
        "A11": ["A11"],
        "A11.118.637": ["A11", "A11.118", "A11.118.637"],
        "A11.118.": ["A11", "A11.118"],
        "A..B": ["A", "A.", "A..B"],
        "..": [],
        None: None,
    }
    assert evaluate(spark, paths.ancestors("value"), expected) == list(
        expected.values()
    )


def test_ancestors_match_brute_force_on_all_short_paths(spark):
    values = all_strings("A.𝛅\n", 5)
    expected = [brute_force.dot_prefixes(value) for value in values]
    assert evaluate(spark, paths.ancestors("value"), values) == expected


def test_parent_branch_and_depth(spark):
    path_info = struct(
        paths.parent("value"), paths.branch("value"), paths.depth("value")
    )
    actual = evaluate(spark, path_info, ["A11", "A11.1.2", "A..B", ".X"])
    assert actual == [
        (None, "A11", 1),
        ("A11.1", "A11", 3),
        ("A.", "A", 3),
        ("", "", 2),
    ]


def test_is_descendant_matches_only_strict_descendants(spark):
    actual = evaluate(
        spark, paths.is_descendant("value", "A11"), ["A11.1", "A11", "A110.5", "a11.1"]
    )
    assert actual == [True, False, False, False]


def test_parse_csv_fields_matches_brute_force(spark):
    lines = [*all_strings('x," ', 6), 'D2,"say ""hi""",X2', "D5," + "n," * 50_000]
    fields = struct(
        *(get(text.parse_csv_fields("value", 3), index) for index in range(3))
    )
    assert evaluate(spark, fields, lines) == [
        brute_force.parse_line_fields(line) for line in lines
    ]


def test_ascii_upper_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_upper("value"), ["dé1ß"]) == ["Dé1ß"]


def test_words_are_distinct_and_lowercase(spark):
    actual = evaluate(spark, text.words("value"), ["Naïve T-cells, naïve.", "", None])
    assert actual == [["naïve", "t", "cells"], [], []]


def test_weeks_start_on_monday_utc_in_any_session_time_zone(spark):
    def to_epoch_micros(*date_parts):
        return int(datetime(*date_parts, tzinfo=UTC).timestamp()) * 1_000_000

    timestamps = [
        to_epoch_micros(2018, 8, 6),
        to_epoch_micros(2018, 8, 13) - 1,
        to_epoch_micros(1969, 12, 31),
    ]
    week_start = unix_micros(times.utc_week_start(timestamp_micros("value")))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        actual = evaluate(spark, week_start, timestamps, "bigint")
    assert actual == [
        to_epoch_micros(2018, 8, 6),
        to_epoch_micros(2018, 8, 6),
        to_epoch_micros(1969, 12, 29),
    ]


def test_hypergeometric_tail_matches_exact_arithmetic(spark):
    cases = [
        (3, 4, 5, 10),
        (5, 5, 5, 6),
        (900, 1000, 1200, 50_000),
        (1005, 2000, 3000, 6000),
    ]

    def compute_exact_tail(observed, successes, draws, population):
        outcomes = range(observed, min(successes, draws) + 1)
        failures = population - successes
        combinations = sum(
            math.comb(successes, k) * math.comb(failures, draws - k) for k in outcomes
        )
        return math.log10(combinations) - math.log10(math.comb(population, draws))

    tail = statistics.log10_hypergeometric_tail(*(col("value")[i] for i in range(4)))
    actual = evaluate(spark, tail, [list(case) for case in cases], "array<bigint>")
    assert actual == pytest.approx(
        [compute_exact_tail(*case) for case in cases], rel=1e-9
    )
    assert actual[2] < -1000


def test_products_of_large_counts_do_not_overflow(spark):
    product = statistics.exact_product("value", "value")
    assert evaluate(spark, product, [10**12 + 1], "bigint") == [(10**12 + 1) ** 2]
