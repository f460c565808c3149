"""Allows or blocks URLs by host and path rules, using only equi-joins on hashes.

A rule (host, path) matches that host and its subdomains if the URL's path starts with the rule's.
Each URL is expanded into candidate lookup keys of the form `host suffix + path prefix`. A table of
four-byte hash prefixes, small even for millions of rules, filters out nearly all of these keys; the
rest are verified against the rules by their full SHA-256 digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from arbordex.operators.joins import join_lookup
from arbordex.storage.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) tuples. Read large lists from storage."""
    rows = [struct(*(lit(value).cast("string") for value in rule)) for rule in rules]
    rules_array = array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add host, path, rule and verdict columns to `pages` (url), replacing any that already exist.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    continues up to `?` or `#`. Both are empty if the URL is null or lacks `://`. When several
    `rules` (verdict, host, path) match, the longest takes precedence, with ties broken by longer
    host and then by `block`. If none matches, the rule is null and the verdict is `default`.

    A null rule path is treated as empty and matches all paths. Rules with no host, or a verdict
    other than `allow` or `block`, are ignored. Each input row, including duplicates, produces one
    output row. URLs of any length are expanded only to the lengths that occur in the rules.
    """
    rules = materialize(_compile_rules(rules))
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    passthrough = pages.drop("host", "path", "rule", "verdict")
    parsed = passthrough.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )

    lookup_keys = _expand_lookup_keys(parsed.select("host", "path"), rules)
    prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    rule_prefixes = rules.select(prefix).distinct()
    candidates = join_lookup(
        lookup_keys.select("*", prefix), rule_prefixes, ["prefix"], "left_semi"
    )
    best_matches = materialize(
        join_lookup(candidates, rules.select("digest", "precedence"), ["digest"])
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    annotated = join_lookup(parsed, best_matches, ["host", "path"], "left")
    return annotated.select("page.*", "host", "path", "rule", verdict)


def _digest(lookup_key: Column) -> Column:
    return unhex(sha2(lookup_key, 256)).alias("digest")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the digest, shape and precedence (including verdict) of each distinct valid rule."""
    host = translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    precedence = struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    compiled = rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        _digest(rule),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("is_folder"),
        precedence.alias("precedence"),
    )
    return compiled.distinct()


def _expand_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, path, digest) per lookup key, for the rules' label counts and path lengths."""
    is_folder = col("is_folder")
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    shapes = rules.agg(
        collect_set("labels"),
        collect_set(when(is_folder, col("path_length"))),
        collect_set(when(~is_folder, col("path_length"))),
    ).first()
    label_counts, folder_lengths, other_lengths = (
        lit(sorted(s)).cast("array<int>") for s in shapes
    )
    host, path = col("host"), col("path")
    host_labels = split(host, r"\.")
    suffixes = transform(
        F.filter(label_counts, lambda count: count <= size(host_labels)),
        lambda count: array_join(F.slice(host_labels, -count, count), "."),
    )
    prefix_lengths = array_union(
        F.filter(folder_lengths, lambda length: substring(path, length, lit(1)) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    return (
        urls.withColumn("suffix", explode(suffixes))
        .withColumn("length", explode(prefix_lengths))
        .select("host", "path", _digest(concat("suffix", left(path, col("length")))))
    )
