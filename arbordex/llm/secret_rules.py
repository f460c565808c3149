"""Secret detection rules and match offset extraction, using only built-in Spark SQL functions."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on the leftmost, non-overlapping matches of a Java regex.

    `pattern` must never produce a zero-length match. A match is reported as a finding if capture
    group `value_group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A 64-bit fingerprint that changes whenever the rule definition changes."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Base rules plus PEM private keys (RFC 7468), JWTs (RFC 7519) and passwords in URLs (RFC 3986).
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,256}+:[^\s/@]{3,256}+@"),
)


def find_secrets(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each row of `blobs` (blob, text, rule_versions) with the rules in its `rule_versions`.

    Returns blob, rule_version, start and end. Offsets are zero-based code points, end exclusive.
    """
    rule_matches = array(
        *(_match_rule(rule, col("text"), col("rule_versions")) for rule in rules)
    )
    matches = (
        blobs.select("blob", inline(rule_matches))
        .select("blob", "rule_version", posexplode("matches").alias("number", "match"))
        .select("blob", "rule_version", "number", "match.*")
        .filter(col("length").isNotNull())
        .distinct()
    )
    # Spark SQL cannot return all match offsets, so use a running sum of gap and match lengths.
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(window)
    return (
        matches.withColumn("end", end)
        .filter("passes")
        .select(
            "blob", "rule_version", (col("end") - col("length")).alias("start"), "end"
        )
    )


def _match_rule(rule: SecretRule, text: Column, rule_versions: Column) -> Column:
    def get_match_lengths(group: int) -> Column:
        captures = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(captures, lambda capture: length(capture))

    version = lit(rule.version).cast("bigint")
    matches = arrays_zip(
        transform(split(text, rule.pattern), lambda gap: length(gap)).alias("gap"),
        get_match_lengths(0).alias("length"),
        transform(
            get_match_lengths(rule.value_group), lambda n: n >= rule.min_length
        ).alias("passes"),
    )
    should_extract = array_contains(rule_versions, version) & text.rlike(rule.pattern)
    return struct(
        version.alias("rule_version"), when(should_extract, matches).alias("matches")
    )
