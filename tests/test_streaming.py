"""Tests for streaming jobs. Each job stops after every delivery and must resume from its store."""

from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from arbordex import schemas
from arbordex.jobs.merge import StoredReport
from arbordex.operators.search import SavedSearches
from arbordex.storage import filesystem
from arbordex.streaming import annotations, feeds, updates
from arbordex.streaming.sink import run_available
from tests.helpers import (
    collect_multiset,
    make_citation,
    timestamp_at_hour,
    collect_dict,
    record_xml,
    update,
    make_vocabulary,
    write_delivery,
)


@pytest.fixture
def vocabulary(spark):
    rows = [("D1", "One", "A11.1"), ("D2", "Two", "A11.2"), ("D3", "Far", "C04")]
    return make_vocabulary(spark, *rows)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that appends updates to the inbox and runs a job until they are processed."""

    def append_and_process(job, *messages):
        spark.createDataFrame(messages, schemas.UPDATES).write.parquet(
            inbox, mode="append"
        )
        run_available(job(feeds.read_update_stream(spark, inbox)))

    return append_and_process


def assert_state_is_on_disk(store):
    checkpoint = Path(store.location, "_checkpoint")
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert list(checkpoint.glob("state/**/*.changelog"))


def test_annotates_deliveries_once_and_quarantines_invalid_records(
    spark, store, inbox, vocabulary
):
    def run_stream():
        parsed = feeds.read_delivery_stream(spark, inbox, files_per_batch=1)
        run_available(annotations.annotate_deliveries(parsed, store, vocabulary))

    # The record with ID "x" is deliberately invalid.
    write_delivery(
        Path(inbox, "b.xml.gz"), record_xml("x", "D3"), record_xml(1, "D3", "D3")
    )
    write_delivery(Path(inbox, "c.xml.gz"), record_xml(1, "D3"))
    run_stream()
    write_delivery(Path(inbox, "a.xml.gz"), record_xml(2, "D3"))
    run_stream()
    run_stream()
    actual = collect_multiset(store.read("annotations"), "file_name", "pmid")
    assert actual == {("b.xml.gz", 1): 2, ("c.xml.gz", 1): 1, ("a.xml.gz", 2): 1}
    assert collect_multiset(store.read("quarantined_elements"), "status") == {
        ("bad_id",): 1
    }
    assert store.last_commit() == 2


@pytest.mark.parametrize("is_published", [False, True])
def test_counts_articles_exactly_once_on_crash_before_or_after_commit(
    spark, store, inbox, vocabulary, monkeypatch, is_published
):
    def ingest_file(file_name, *lines):
        Path(inbox, file_name).write_text("\n".join(lines))
        stream = feeds.read_annotation_stream(spark, inbox)
        run_available(annotations.maintain_subtree_report(stream, store, vocabulary))

    def simulate_crash(*args, original_rename=filesystem.rename):
        if is_published:
            original_rename(*args)
        raise ConnectionError

    ingest_file("1.csv", "1,D1,N,A11.1", "1,D9,Y,A11.1", "1,D1,N,A11", ",D2,N,A11.9")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "rename", simulate_crash)
        ingest_file("2.csv", "1,D1,N,A11.1", "2,D1,N,A11.1")
    ingest_file("3.csv", "2,D1,N,A11.1", "3,D1,N,A11.1")
    assert collect_multiset(store.read("report")) == {
        ("A11.1", "One", 3): 1,
        ("A11.9", None, 0): 1,
    }
    assert_state_is_on_disk(store)


def test_retracts_counts_and_ignores_stale_updates(spark, store, deliver, vocabulary):
    report = StoredReport(store, vocabulary)
    baseline = [make_citation(1, ["D1"]), make_citation(2, ["D3"])]
    report.load(spark.createDataFrame(baseline, schemas.CITATIONS))

    def build_job(stream):
        return updates.maintain_counts(stream, report)

    deliver(build_job, update(5, 1, 9, ["D2"]), update(6, 2, 9))
    assert collect_dict(report.read(), "tree_number", "articles") == {
        "A11": 1,
        "A11.2": 1,
    }
    deliver(
        build_job,
        update(3, 2, 1, ["D3"]),
        update(7, 3, 1, ["D1", "D2"]),
        update(5, 1, 9, ["D2"]),
    )
    assert collect_dict(report.read(), "tree_number", "articles") == {
        "A11": 2,
        "A11.1": 1,
        "A11.2": 2,
    }


def test_late_update_is_counted_in_its_event_time_week(store, deliver, vocabulary):
    def build_job(stream):
        return updates.monitor_weekly_activity(stream, store, vocabulary)

    on_time_update = update(1, 1, 0, ["D1", "D2"], received=48)
    deliver(build_job, on_time_update, update(2, 1, 168, ["D1"], received=169))
    deliver(
        build_job,
        on_time_update,
        update(3, 1, 167, ["D2"], received=5000),
        update(4, 2, 3),
    )
    activity_by_week = {
        row[0].astimezone(UTC): row[1:] for row in store.read("activity").collect()
    }
    assert activity_by_week == {
        timestamp_at_hour(0): ("A11", 2, 1, 1),
        timestamp_at_hour(168): ("A11", 1, 1, 0),
    }
    assert_state_is_on_disk(store)


def test_alert_is_raised_once_in_first_matching_batch(
    spark, store, deliver, vocabulary
):
    search_rows = [(1, ["A11"], None, ["C04"]), (2, ["A11.1", "A11.2"], [], [])]
    searches = SavedSearches(
        spark.createDataFrame(search_rows, schemas.SEARCHES), vocabulary
    )

    def build_job(stream):
        return updates.raise_search_alerts(stream, store, searches)

    deliver(
        build_job,
        update(1, 7, 0, ["D1"]),
        update(2, 7, 1, ["D2"]),
        update(3, 8, 0, ["D1", "D3"]),
    )
    assert collect_multiset(store.read("alerts")) == {(1, 7): 1}
    deliver(
        build_job,
        update(4, 7, 2, ["D1", "D2"]),
        update(5, 7, 3),
        update(6, 8, 1, ["D1"]),
    )
    assert collect_multiset(store.read("alerts")) == {(1, 7): 1, (2, 7): 1, (1, 8): 1}


def test_late_update_without_headings_backdates_indexing_delay_start_and_end(
    store, deliver
):
    def build_job(stream):
        return updates.track_indexing_delay(stream, store)

    def read_delays():
        return collect_dict(
            updates.read_indexing_delays(store), "pmid", "delay_seconds"
        )

    deliver(
        build_job, update(1, 1, 3, ["D1"]), update(2, 1, 5, []), update(3, 2, 0, [None])
    )
    assert read_delays() == {1: None, 2: None}
    deliver(build_job, update(4, 1, 9, ["D9"]))
    assert read_delays() == {1: 4 * 3600, 2: None}
    deliver(build_job, update(5, 1, 2, []))
    assert read_delays() == {1: 3600, 2: None}
