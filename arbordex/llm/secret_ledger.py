"""Incremental secret scanning across file versions, deduplicated by content hash.

A *blob* is a text identified by its SHA-256 digest. The ledger stores two tables:

    scanned     blob, rule_versions               rule versions already applied to each blob
    findings    blob, rule_version, start, end    offsets of the detected secrets

A scan processes only the (blob, rule version) pairs missing from the ledger, so a new snapshot
scans only new content and a rule change reruns only that rule. Findings are then joined back to
every path that contains the blob. The ledger stores only offsets, never secret values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    left,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from arbordex.llm.secret_rules import DEFAULT_RULES, SecretRule, find_secrets
from arbordex.operators.joins import join_lookup
from arbordex.session import task_count_for
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

REDACTION = "[REDACTED]"

_SCANNED_SCHEMA = "blob binary, rule_versions array<bigint>"
_FINDINGS_SCHEMA = "blob binary, rule_version bigint, start bigint, end bigint"


@dataclass(frozen=True)
class SecretLedger:
    """Scan ledger backed by `store`. Only findings for the rule versions in `rules` are returned.

    Methods take a DataFrame of file versions with a `text` column and key columns that identify
    each row, such as path and commit. Text is scanned in full, and null text is treated as empty.
    Keys may be null or duplicated; every input row gets its own result. Empty input leaves the
    ledger unchanged.
    """

    store: Store
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def scan(self, file_versions: DataFrame, key_cols: Sequence[str]) -> int:
        """Scan new (blob, rule version) pairs in a single commit and return the number of pairs."""
        # Pick one representative row per blob so duplicates are not scanned or shuffled together.
        hashed_df = file_versions.select(
            _content_hash(), xxhash64(*key_cols).alias("holder"), _text()
        )
        blobs = hashed_df.groupBy("blob").agg(F.min("holder").alias("holder"))
        scanned_df = (
            self.store.read("scanned", _SCANNED_SCHEMA)
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        pending_versions = coalesce(
            array_except(self._versions(), "seen"), self._versions()
        )
        pending_df = materialize(
            blobs.join(scanned_df, "blob", "left")
            .select("blob", "holder", pending_versions.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )
        n_pairs = pending_df.agg(F.sum(size("rule_versions"))).first()[0] or 0
        if n_pairs:
            findings = find_secrets(
                hashed_df.join(pending_df, ["blob", "holder"]), self.rules
            )
            with self.store.commit() as commit:
                commit.append(
                    "findings",
                    materialize(findings.coalesce(task_count_for(pending_df))),
                )
                commit.append("scanned", pending_df.drop("holder"))
        return n_pairs

    def report(self, file_versions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Scan and return each row's keys and `spans` (kind, start, end), sorted by start and rule."""
        self.scan(file_versions, key_cols)
        kinds = lit([rule.kind for rule in self.rules])
        sorted_spans = sort_array(collect_list(struct("start", "rule_no", "end")))
        spans = transform(
            sorted_spans,
            lambda span: struct(
                kinds[span.rule_no].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        spans_by_blob = materialize(
            self._findings().groupBy("blob").agg(spans.alias("spans"))
        )
        hashed_df = file_versions.select(
            struct(*key_cols).alias("keys"), _content_hash()
        )
        return join_lookup(hashed_df, spans_by_blob, ["blob"], "left").select(
            "keys.*", coalesce("spans", array()).alias("spans")
        )

    def redact(self, file_versions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Scan and replace findings with `[REDACTED]`, merging overlapping or adjacent spans."""
        self.scan(file_versions, key_cols)
        window = Window.partitionBy("blob").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = when(col("covered") < col("start"), struct("covered", "start"))
        findings = self._findings()
        gaps_by_blob = materialize(
            findings.withColumn("covered", prev_max_end)
            .groupBy("blob")
            .agg(
                F.min("start").alias("first_start"),
                sort_array(collect_list(gap)).alias("gaps"),
                F.max("end").alias("last_end"),
            )
            .coalesce(task_count_for(findings))
        )
        hashed_df = file_versions.select(struct("*").alias("row"), _content_hash())
        text = col("row.text")
        redacted = when(col("gaps").isNull(), text).otherwise(_redact_text(text))
        joined_df = join_lookup(hashed_df, gaps_by_blob, ["blob"], "left")
        return joined_df.select(
            col("row").withField("text", redacted).alias("row")
        ).select("row.*")

    def _versions(self) -> Column:
        return array_distinct(
            lit([rule.version for rule in self.rules]).cast("array<bigint>")
        )

    def _findings(self) -> DataFrame:
        rule_versions = lit([rule.version for rule in self.rules]).cast("array<bigint>")
        rule_index = array_position(rule_versions, col("rule_version")).cast("int") - 1
        findings = self.store.read("findings", _FINDINGS_SCHEMA).withColumn(
            "rule_no", rule_index
        )
        return findings.filter(col("rule_no") >= 0)


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def _content_hash() -> Column:
    return unhex(sha2(_text(), 256)).alias("blob")


def _redact_text(text: Column) -> Column:
    """Join the text before, between and after the findings with redaction markers."""
    marker = lit(REDACTION.encode("utf-32-be"))

    def join_gaps(utf32_text: Column) -> Column:
        def render_gap(gap: Column) -> Column:
            byte_pos = (4 * gap.covered + 1).cast("int")
            n_bytes = 4 * (gap.start - gap.covered)
            gap_bytes = substring(utf32_text, byte_pos, n_bytes.cast("int"))
            return decode(concat(marker, gap_bytes), "UTF-32")

        return array_join(transform("gaps", render_gap), "")

    # Each UTF-8 substring scans from the start, so encode once as UTF-32 and slice by byte offset.
    middle = transform(array(encode(make_valid_utf8(text), "UTF-32")), join_gaps)[0]
    prefix = left(text, col("first_start").cast("int"))
    suffix = substr(text, (col("last_end") + 1).cast("int"))
    return concat(prefix, middle, lit(REDACTION), suffix)
