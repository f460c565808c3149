"""CLI tests, run in the shared test Spark session."""

import shutil
from pathlib import Path

import pytest

from arbordex.cli import main
from arbordex.jobs.merge import StoredCatalogue
from arbordex.plans.annotations import catalogue_report
from arbordex.storage.store import Store
from tests.helpers import collect_multiset, read_csv_files
from tests.worked_example import REPORT

pytestmark = pytest.mark.usefixtures("spark")


def test_report_pipeline_end_to_end(store, deliveries, vocabulary_file, capsys):
    main(["annotate", deliveries, vocabulary_file, "--strict"])
    main(["compact-archive", f"{deliveries}.msh", store.location])
    main(["repair-archive", store.location, vocabulary_file, store.location])
    main(["report", store.location, vocabulary_file, "--preview"])
    main(["branch-reports", f"{deliveries}.msh", vocabulary_file])
    main(["citation-report", deliveries, vocabulary_file])
    branch_partition_dir = f"{deliveries}.msh.branches/branch=A11"
    report_dirs = [f"{store.location}.A11", branch_partition_dir, f"{deliveries}.A11"]
    assert [list(read_csv_files(path).values()) for path in report_dirs] == [
        [REPORT]
    ] * 3
    assert "subtree" in capsys.readouterr().out


def test_load_commands(store, deliveries, vocabulary_file):
    for command in ("validate", "load-citations", "reconcile"):
        main([command, deliveries, store.location])
    main(["load-vocabulary", vocabulary_file, store.location])
    main(["annotate-resumable", deliveries, vocabulary_file, store.location])
    expected_counts = {
        "status_counts": 5,
        "citations": 6,
        "vocabulary": 11,
        "annotations": 43,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    live_records = collect_multiset(store.read("live_records"), "pmid", "pmid_version")
    assert set(live_records) == {(102, 1), (103, None), (104, 2), (105, 1)}
    assert catalogue_report(store.spark, store.location).first() == (
        "A11.118",
        "Blood Cells",
        3,
    )


def test_merge_and_stream_commands(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(Path(awkward_dir, "citation_updates.parquet"), input_dir)
    catalogue_store, counts_store = (
        Store(spark, str(tmp_path / name)) for name in ("catalogue", "counts")
    )
    main(["merge", "catalogue", awkward_dir, str(input_dir), catalogue_store.location])
    main(["stream", "counts", awkward_dir, str(input_dir), counts_store.location])
    assert (
        not StoredCatalogue(catalogue_store)
        .read()
        .filter("update_id IS NOT NULL")
        .isEmpty()
    )
    assert counts_store.last_commit() == 1


def test_analyze_applies_and_validates_parameters(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "analyze",
            "catalogue_report",
            awkward_dir,
            "--set",
            "root=B01.2",
            "--output",
            output_dir,
        ]
    )
    assert collect_multiset(spark.read.parquet(output_dir), "TreeNumber") == {
        ("B01.2.1",): 1
    }
    with pytest.raises(SystemExit, match="no parameter depth"):
        main(["analyze", "catalogue_report", awkward_dir, "--set", "depth=2"])


def test_analyze_writes_to_specified_store(store, awkward_dir):
    main(
        [
            "analyze",
            "subject_search_batch",
            awkward_dir,
            "--set",
            f"location={store.location}",
        ]
    )
    assert set(collect_multiset(store.read("matches")).values()) == {1}


def test_help_lists_analyses(capsys):
    with pytest.raises(SystemExit):
        main(["analyze", "--help"])
    assert "emerging_subjects last_year=2018" in capsys.readouterr().out
