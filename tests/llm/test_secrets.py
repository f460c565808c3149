"""Tests for the secret ledger against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from arbordex.llm import queries
from arbordex.llm.secret_ledger import REDACTION, SecretLedger
from arbordex.llm.secret_rules import BASE_RULES, SecretRule
from tests.helpers import collect_multiset, physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
)

VERSIONS_SCHEMA = "path string, revision int, text string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *[
        "Password",
        "token",
        "API_KEY",
        "ſecret",
        "secret=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ],
    *["AKIA", "TEST0000", "0123456789ab", "abc", "x", "😀", "é", "\ufeff"],
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_redact(text):
    characters = list(text)
    for _, start, end in reference_spans(text):
        characters[start:end] = "\uffff" * (end - start)
    return re.sub("\uffff+", REDACTION, "".join(characters))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += ["secret=token: abcdefgh", "token=made+up\ufeff😀 " * 30_000]
    return [*enumerate(texts), *300 * [(None, "é AKIA" + "0" * 24)]]


def test_secret_findings_match_reference_spans(spark, tmp_path, rows):
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "blob", "spans"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(kind == rule.kind for kind, *_ in spans) for rule in BASE_RULES]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    findings = queries.secret_findings(spark, str(tmp_path))
    assert collect_multiset(findings) == expected
    assert not re.search("Python|Arrow|Pandas", physical_plan(findings))


def test_redacts_only_matched_spans(spark, store, rows, without_broadcasts):
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "row", "gaps"
    )
    expected = Counter(
        (doc_id, text and reference_redact(text), "clash", "clash")
        for doc_id, text in rows
    )
    assert (
        collect_multiset(SecretLedger(store).redact(documents, ["doc_id"])) == expected
    )


def test_scan_is_incremental_and_report_covers_all_paths(spark, store):
    secret_text = "x password=madeup1"
    keys = ["path", "revision"]
    history = [("a", 1, secret_text), ("b", 1, secret_text), ("a", 2, "clean PIN-1234")]
    ledger = SecretLedger(store, BASE_RULES)
    assert ledger.scan(spark.createDataFrame(history, VERSIONS_SCHEMA), keys) == 2 * 3

    versions = spark.createDataFrame(
        [*history, ("c", 3, secret_text), ("d", 3, "new")], VERSIONS_SCHEMA
    )
    assert ledger.scan(versions, keys) == 1 * 3
    assert ledger.scan(versions, keys) == 0

    updated_ledger = SecretLedger(store, [SecretRule("pin", r"PIN-\d+"), BASE_RULES[0]])
    assert updated_ledger.scan(versions, keys) == 3 * 1
    assert {
        row[:2]: row.spans for row in updated_ledger.report(versions, keys).collect()
    } == {
        **dict.fromkeys([("a", 1), ("b", 1), ("c", 3)], [("assign", 2, 18)]),
        ("a", 2): [("pin", 6, 14)],
        ("d", 3): [],
    }
    assert ledger.report(versions, keys).where("revision = 2").first().spans == []
    assert store.last_commit() == 2


def test_default_rules_redact_private_keys_jwts_and_url_credentials(spark, store):
    texts = [
        "key: -----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----.",
        "key: eyJtYWRlIjoxfQ.eyJ1cCI6MjJ9.bWFkZS11cA.",
        "key: ://someone:made-up@.",
    ]
    redacted = SecretLedger(store).redact(make_documents(spark, texts), ["doc_id"])
    assert collect_multiset(redacted, "text") == {(f"key: {REDACTION}.",): 3}


def test_empty_input_leaves_ledger_empty(spark, store):
    assert SecretLedger(store).report(make_documents(spark, []), ["doc_id"]).isEmpty()
    assert store.is_empty()
