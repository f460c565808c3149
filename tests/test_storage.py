"""Tests for the shared workspace folder, stores and article tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from arbordex.storage import workspace
from arbordex.storage.article_table import ArticleLog, ArticleBatch, ArticleTable
from arbordex.storage.growing_table import TieredTable
from arbordex.storage.store import Store
from tests.helpers import collect_multiset, physical_plan, settings


def ids(df):
    return sorted(row.id for row in df.collect())


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def input_files_exist(df):
        return [Path(urlparse(url).path).exists() for url in df.inputFiles()]

    outer_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        inner_df = workspace.materialize(spark.range(1))
        assert all(input_files_exist(inner_df))
    assert all(input_files_exist(outer_df)) and not any(input_files_exist(inner_df))


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://localhost:7077"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_folder_fallback_does_not_modify_session(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(workspace.LOCAL_SESSION_FOLDER_VARIABLE, str(tmp_path))
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", None)
    assert str(tmp_path) in workspace.materialize(spark.range(1)).inputFiles()[0]


def test_materialize_step_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def run_step():
        intermediates.append(workspace.materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    assert ids(workspace.materialize_step(spark, run_step)) == [1, 2]
    assert not any(
        Path(urlparse(url).path).exists() for url in intermediates[0].inputFiles()
    )


def test_tiered_table_part_count_stays_bounded(spark):
    table = TieredTable()
    part = workspace.materialize(spark.range(1))
    for _ in range(40):
        table.add(part, 1)
        assert physical_plan(table.read()).count("FileScan") <= 8
    assert table.read().count() == 40


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name]"))
    first_snapshot = store.publish("t", spark.range(2))
    store.publish("t", spark.range(5, 6))
    with store.commit() as commit:
        commit.append("t", spark.range(6, 8))
    assert ids(store.read("t")) == [5, 6, 7]
    assert ids(first_snapshot) == [0, 1]


def test_commit_listing_stops_at_latest_overwrite(spark, store, monkeypatch):
    for commit_number in (7, 1099, 1100, 1234):
        with store.commit(commit_number) as commit:
            df = spark.range(commit_number, commit_number + 1, numPartitions=1)
            commit.append("log", df)
            (commit.replace if commit_number < 1100 else commit.append)("t", df)
    assert ids(store.read("log")) == [7, 1099, 1100, 1234]

    listed_paths, original_find = [], Store._find

    def spy_find(self, pattern):
        listed_paths.extend(paths := original_find(self, pattern))
        return paths

    monkeypatch.setattr(Store, "_find", spy_find)
    assert ids(store.read("t")) == [1099, 1100, 1234]
    assert not any("commit-00000007/" in path for path in listed_paths)


def test_failed_commit_is_rolled_back(spark, store):
    store.publish("t", spark.range(1))
    with pytest.raises(ConnectionError), store.commit() as commit:
        commit.replace("t", spark.range(9))
        raise ConnectionError
    assert (store.last_commit(), ids(store.read("t"))) == (0, [0])
    assert not list(Path(store.location, "_pending").iterdir())


def test_duplicate_commit_number_is_rejected(spark, store):
    store.publish("t", spark.range(1))
    with pytest.raises(FileExistsError), store.commit(0):
        pass


def test_missing_table_reads_as_empty_only_with_explicit_schema(store):
    assert store.read("t", "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_article_table_replaces_rows_by_pmid_and_auto_compacts(spark, store):
    table = ArticleTable(store, "rows", max_parts=3)
    changes = [
        {1: "ab", 2: "c", 3: "d"},
        {1: "e"},
        {1: "ff", 2: ""},
        {4: "g"},
        {2: "h", 3: ""},
    ]
    expected = {}
    for change in changes:
        rows = [
            (pmid, letter) for pmid, letters in change.items() for letter in letters
        ]
        with store.commit() as commit:
            pmids_df = spark.createDataFrame(
                [(pmid,) for pmid in change], "pmid bigint"
            )
            updates_df = spark.createDataFrame(rows, "pmid bigint, x string")
            table.revise(commit, ArticleBatch(pmids_df), updates_df)
        expected |= change
        expected_rows = [
            (pmid, letter) for pmid, letters in expected.items() for letter in letters
        ]
        assert sorted(collect_multiset(table.read()).elements()) == sorted(
            expected_rows
        )
        assert len(store.parts("rows")) <= 3


def test_article_log_part_count_stays_bounded_across_batches(spark, store):
    log = ArticleLog(store, "seen", "pmid bigint")
    for batch_id in range(40):
        with store.commit() as commit:
            log.append(
                commit, spark.range(batch_id, 400, 40, numPartitions=1).toDF("pmid")
            )
        assert len(store.parts("seen")) <= log.max_parts
    assert sorted(row.pmid for row in log.read().collect()) == list(range(400))


def test_batch_read_pushes_down_pmid_range_filters(spark, store):
    table = ArticleTable(store, "rows")
    with store.commit() as commit:
        table.load(
            commit, spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS pmid")
        )
    batch_pmids = [-5, *range(100, 140), 900_000]
    batch = ArticleBatch(
        spark.createDataFrame([(pmid,) for pmid in batch_pmids], "pmid bigint")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = table.read(batch)
        assert sorted(row.pmid for row in result_df.collect()) == batch_pmids[1:]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "GreaterThanOrEqual(pmid,900000)" in scan.metadata().apply("PushedFilters")
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_batch_covers_sparse_pmids_with_bounded_range_count(spark):
    pmids = [n**3 * (-1) ** n for n in range(500)] + [2**63 - 1, -(2**63)]
    ranges = ArticleBatch(
        spark.createDataFrame([(pmid,) for pmid in pmids], "pmid bigint")
    ).ranges
    assert len(ranges) <= 32
    assert all(any(lower <= pmid <= upper for lower, upper in ranges) for pmid in pmids)
