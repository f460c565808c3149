"""Per-stage and end-to-end pipeline tests with injected edge-case rows. The secret is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from arbordex.llm import queries
from arbordex.storage.workspace import materialize
from tests.llm.corpus import with_clashing_columns, split_words

CLASHING_COLUMNS = (
    "row",
    "found",
    "blob",
    "topic",
    "draw",
    "digest",
    "length",
    "sequence_id",
)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    sample = queries.read_table(spark, sample_dir, "documents")
    labels = queries.read_table(spark, sample_dir, "labels").filter("quality = 1")
    clean_rows = (
        sample.join(labels, "doc_id").filter("lang = 'en'").orderBy("doc_id").collect()
    )
    words = [word for row in clean_rows for word in split_words(row.text)][::-1]

    def make_text(index):
        return " ".join(words[200 * index : 200 * index + 200])

    injected_texts = {
        1001: None,
        1002: "12 345 … 6",
        1003: "это совсем другой язык, которого здесь нет " * 9,
        1004: make_text(0),
        1005: make_text(0).upper(),
        1006: make_text(0) + " the",
        1007: make_text(1) + " password=madeup123 the",
        1008: " ".join(words),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    rows += 2 * [(1009, make_text(2), "en", "src0", 1)] + [
        (None, make_text(3), "en", "src0", 1)
    ]
    docs = with_clashing_columns(
        sample.union(spark.createDataFrame(rows, sample.schema)), *CLASHING_COLUMNS
    )
    tables = {"input": materialize(docs)}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = materialize(stage(spark, docs, sample_dir))
    return {name: table.collect() for name, table in tables.items()}


def planted_ids(rows):
    return sorted(row.doc_id for row in rows if (row.doc_id or 0) > 1000)


def test_all_stages_except_last_preserve_columns(outputs):
    assert len({tuple(rows[0].__fields__) for rows in list(outputs.values())[:-1]}) == 1


def test_drops_documents_with_unknown_language(outputs):
    assert planted_ids(outputs["language_id"]) == [
        1004,
        1005,
        1006,
        1007,
        1008,
        1009,
        1009,
    ]
    assert len(outputs["language_id"]) >= 0.9 * len(outputs["input"])
    assert all(row.lang for row in outputs["language_id"])


def test_deduplication_keeps_one_document_per_cluster(outputs):
    assert planted_ids(outputs["near_duplicates"]) == [1004, 1007, 1008, 1009]
    assert set(outputs["near_duplicates"]) <= set(outputs["language_id"])


def test_redacts_secrets_without_dropping_documents(outputs):
    before, after = (
        {r.doc_id: r for r in outputs[s]} for s in ("near_duplicates", "secret_scan")
    )
    assert after[1007].text == before[1007].text.replace(
        "password=madeup123", "[REDACTED]"
    )
    assert after[1007].n_chars == len(after[1007].text)
    assert before.keys() == after.keys() and after[1009] == before[1009]


def test_mixing_returns_subset_and_all_sampled_documents_are_packed(outputs):
    assert set(outputs["source_mixing"]) < set(outputs["secret_scan"])
    first_pieces = Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
    assert first_pieces == Counter(row.doc_id for row in outputs["source_mixing"])
    assert all(len(row.ids) == 4 * row.length for row in outputs["packing"])


def test_empty_input_returns_empty_output(spark, sample_dir, tmp_path):
    empty = queries.read_table(spark, sample_dir, "documents").limit(0)
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
