"""Tests for merging the update feed into stored tables."""

import pytest
from pyspark.sql.functions import lit

from arbordex import schemas
from arbordex.jobs.merge import StoredAnnotations, StoredCatalogue, StoredReport
from arbordex.operators.updates import (
    build_heading_history,
    headings_as_of,
    split_by_arrival,
)
from arbordex.sources.tables import Tables
from tests.helpers import (
    collect_multiset,
    make_citation,
    timestamp_at_hour,
    collect_dict,
    update,
    make_vocabulary,
)

BASELINE = [
    make_citation(1, ["D1"]),
    make_citation(1, ["D2"], 2),
    make_citation(2, ["D1"]),
    make_citation(3, ["D3"]),
]
NEWER_UPDATES = [
    update(10, 1, 5, ["D3"]),
    update(11, 2, 5),
    update(12, 4, 5, ["D3", "D3"]),
]
OLDER_UPDATES = [update(20, 1, 4, ["D1"]), update(9, 2, 5, ["D2"]), update(21, 4, None)]


@pytest.fixture
def vocabulary(spark):
    rows = [("D1", "One", "A11.1"), ("D2", "Two", "A11.1.2"), ("D3", None, "A11.3")]
    return make_vocabulary(spark, *rows)


def merge_out_of_order_with_replay(spark, target):
    target.load(spark.createDataFrame(BASELINE, schemas.CITATIONS))
    batches = [NEWER_UPDATES * 2, OLDER_UPDATES, NEWER_UPDATES]
    return [
        target.merge(spark.createDataFrame(batch, schemas.UPDATES)) for batch in batches
    ]


def test_merge_keeps_latest_records_despite_stale_and_duplicate_updates(spark, store):
    catalogue = StoredCatalogue(store)
    merge_out_of_order_with_replay(spark, catalogue)
    assert collect_dict(catalogue.read(), "pmid", "update_id") == {
        1: 10,
        3: None,
        4: 12,
    }


def test_stale_and_duplicate_updates_do_not_change_annotations(
    spark, store, vocabulary
):
    annotations = StoredAnnotations(store, vocabulary)
    changes = merge_out_of_order_with_replay(spark, annotations)
    assert [change.count() for change in changes] == [11, 0, 0]
    assert collect_multiset(annotations.read(), "pmid", "descriptor_ui") == {
        (1, "D3"): 2,
        (3, "D3"): 2,
        (4, "D3"): 4,
    }


def test_stored_report_drops_nodes_with_no_remaining_articles(spark, store, vocabulary):
    report = StoredReport(store, vocabulary, "A11")
    first_batch_changes, *_ = merge_out_of_order_with_replay(spark, report)
    assert collect_dict(first_batch_changes, "tree_number", "lost") == {
        "A11.1": 2,
        "A11.1.2": 1,
        "A11.3": 0,
    }
    assert collect_multiset(report.read()) == {("A11.3", None, 3): 1}


def test_stored_report_rejects_merge_with_different_root(spark, store, vocabulary):
    baseline = spark.createDataFrame(BASELINE, schemas.CITATIONS)
    StoredReport(store, vocabulary, "A11.1").load(baseline)
    with pytest.raises(FileNotFoundError, match="outlines_below_A11"):
        StoredReport(store, vocabulary, "A11").merge(
            spark.createDataFrame(NEWER_UPDATES, schemas.UPDATES)
        )
    assert store.last_commit() == 0


def test_baseline_load_rejects_non_empty_store(spark, store):
    citations = spark.createDataFrame(BASELINE, schemas.CITATIONS)
    StoredCatalogue(store).load(citations)
    with pytest.raises(FileExistsError):
        StoredCatalogue(store).load(citations)


def test_heading_history_supports_point_in_time_queries(spark):
    updates = [update(1, 1, 2, ["D2"]), update(2, 1, 4), update(3, 1, 6, ["D1"])]
    history = build_heading_history(
        spark.createDataFrame([make_citation(1, ["D1"])], schemas.CITATIONS),
        spark.createDataFrame(updates, schemas.UPDATES),
    )
    history = spark.createDataFrame(history.collect(), history.schema)
    snapshots = [
        collect_multiset(headings_as_of(history, lit(timestamp_at_hour(hour))))
        for hour in (1, 2, 5, 6)
    ]
    assert snapshots == [{(1, "D1"): 1}, {(1, "D2"): 1}, {}, {(1, "D1"): 1}]


def test_validity_intervals_span_update_chunks(spark):
    updates = [update(n, 1, n, ["D1", "D2"] if n % 3 else ["D2"]) for n in range(1, 12)]
    history = build_heading_history(
        spark.createDataFrame(
            [make_citation(1, ["D2"]), make_citation(2, ["D1"])], schemas.CITATIONS
        ),
        spark.createDataFrame([*updates, update(20, 2, 1)], schemas.UPDATES),
        run_steps=4,
    )
    expected = [
        (1, "D1", 1, 1, 3),
        (1, "D1", 2, 4, 6),
        (1, "D1", 3, 7, 9),
        (1, "D1", 4, 10, None),
    ]
    expected += [(1, "D2", 1, None, None), (2, "D1", 1, None, 20)]
    actual = collect_multiset(
        history, "pmid", "descriptor_ui", "spell", "added_by", "removed_by"
    )
    assert actual == dict.fromkeys(expected, 1)


def test_split_by_arrival_returns_ordered_batches_covering_all_updates(
    spark, sample_dir
):
    updates = Tables(spark, sample_dir).updates.select("received_at")
    batches = [sorted(batch.collect()) for batch in split_by_arrival(updates, 3)]
    assert all(batches)
    assert [row for batch in batches for row in batch] == sorted(updates.collect())
