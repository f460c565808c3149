"""End-to-end tests for the file-based jobs. All invalid input is synthetic."""

import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from arbordex import (
    read_annotations,
    read_reports,
    read_vocabulary,
    schemas,
    write_annotations,
    write_report,
)
from arbordex.jobs import annotate, archive, load, report
from arbordex.operators.annotations import HEADING_COLUMNS
from arbordex.sources import citation_xml, vocabulary_csv
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from tests.helpers import (
    collect_multiset,
    read_csv_files,
    collect_dict,
    physical_plan,
    record_xml,
    settings,
    write_delivery,
    write_gzip,
)
from tests.worked_example import REPORT, ROWS_PER_HEADING, VOCABULARY


def test_annotate_and_report_match_worked_example_and_append_on_rerun(
    spark, deliveries, vocabulary_file
):
    annotations_dir = annotate.run_annotate(spark, deliveries + "/", vocabulary_file)
    report_dir = report.run_subtree_report(spark, annotations_dir, vocabulary_file)
    assert (annotations_dir, report_dir) == (
        f"{deliveries}.msh",
        f"{deliveries}.msh.A11",
    )
    assert (
        collect_multiset(read_annotations(spark, annotations_dir), *HEADING_COLUMNS)
        == ROWS_PER_HEADING
    )
    assert "104,D900002,,A11.118\n" in "".join(read_csv_files(annotations_dir).values())
    assert list(read_csv_files(report_dir).values()) == [REPORT]

    first_run_files = read_csv_files(annotations_dir)
    annotate.run_annotate(spark, deliveries, vocabulary_file)
    report.run_subtree_report(spark, annotations_dir, vocabulary_file)
    assert first_run_files.items() < read_csv_files(annotations_dir).items()
    assert read_annotations(spark, annotations_dir).count() == 86
    assert list(read_csv_files(report_dir).values()) == [REPORT, REPORT]


def test_citation_report_matches_worked_example(spark, deliveries, vocabulary_file):
    report_dir = report.run_citation_report(spark, deliveries, vocabulary_file)
    assert list(read_csv_files(report_dir).values()) == [REPORT]


def test_citation_report_accepts_custom_root(spark, deliveries, vocabulary_file):
    report_dir = report.run_citation_report(
        spark, deliveries, vocabulary_file, root="A15.382"
    )
    assert list(read_csv_files(report_dir).values()) == ["A15.382.490,Leukocytes,2\n"]


def test_annotate_accepts_single_file(spark, deliveries, vocabulary_file, tmp_path):
    output_dir = str(tmp_path / "out")
    annotate.run_annotate(spark, f"{deliveries}/2.xml.gz", vocabulary_file, output_dir)
    assert collect_multiset(read_annotations(spark, output_dir), "pmid") == {
        (104,): 5,
        (105,): 4,
    }


def test_annotate_quarantines_invalid_input_and_continues(spark, deliveries, tmp_path):
    malformed_xml = record_xml(107, "D900006", inside="<Open>")
    write_delivery(
        Path(deliveries, "3.xml.gz"), malformed_xml, record_xml(108, "D900006")
    )
    vocabulary_path = write_gzip(
        tmp_path / "faulty.csv.gz", f"D1,short\n\n{VOCABULARY}"
    )
    output_dir = annotate.run_annotate(spark, deliveries, vocabulary_path)
    assert read_annotations(spark, output_dir).count() == 44
    quarantined_df = spark.read.parquet(f"{output_dir}.quarantine/elements")
    assert collect_multiset(quarantined_df) == {
        ("3.xml.gz", 1, "malformed", malformed_xml): 1
    }
    assert collect_multiset(
        spark.read.parquet(f"{output_dir}.quarantine/vocabulary_lines")
    ) == {(1, "D1,short"): 1}


def test_strict_mode_writes_no_annotations_on_invalid_input(
    spark, deliveries, vocabulary_file
):
    write_delivery(Path(deliveries, "3.xml.gz"), record_xml("x"))
    with pytest.raises(ValueError, match="bad_id"):
        annotate.run_annotate(spark, deliveries, vocabulary_file, strict=True)
    assert not Path(f"{deliveries}.msh").exists()


def test_resume_after_mid_commit_failure_writes_exactly_once(
    spark, store, deliveries, vocabulary_file, monkeypatch
):
    write_delivery(Path(deliveries, "3 [empty].xml.gz"))

    def run_job(**options):
        return annotate.run_resumable_annotate(
            store, deliveries, vocabulary_file, **options
        )

    def raise_connection_error(*_):
        raise ConnectionError

    assert run_job(files_per_commit=1, max_commits=1) == 1
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(annotate, "_records_per_file", raise_connection_error)
        run_job()
    assert store.read("annotations").count() == 34
    assert (run_job(files_per_commit=1), run_job()) == (2, 0)
    assert (
        collect_multiset(store.read("annotations"), *HEADING_COLUMNS)
        == ROWS_PER_HEADING
    )
    assert collect_multiset(annotate.get_annotation_progress(store)) == {
        ("1.xml.gz", 4, 34, 3): 1,
        ("2.xml.gz", 2, 9, 2): 1,
        ("3 [empty].xml.gz", 0, 0, 0): 1,
    }
    report_dir = report.run_subtree_report(spark, store.location, vocabulary_file)
    assert list(read_csv_files(report_dir).values()) == [REPORT]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "ends,\\",
        '\\"',
        "#x",
        "é𝛅",
        None,
    ]
    annotations = spark.createDataFrame(
        [(1, text, text, text) for text in texts], schemas.ANNOTATIONS
    )
    write_annotations(annotations, str(tmp_path / "annotations"))
    assert collect_multiset(
        read_annotations(spark, str(tmp_path / "annotations"))
    ) == collect_multiset(annotations)
    report_rows = [(text, text, 1) for text in [*texts, "two\nlines"]]
    write_report(
        spark.createDataFrame(report_rows, schemas.REPORT), str(tmp_path / "report")
    )
    assert set(collect_multiset(read_reports(spark, str(tmp_path / "report")))) == set(
        report_rows
    )


def test_read_annotations_raises_on_malformed_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text("seven,D1,N,A11.1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_annotations(spark, str(tmp_path)).collect()


def test_node_name_comes_from_last_matching_line(spark, tmp_path):
    lines = 'D1,zebra,X1\nD2,"say ""hi""",X1,extra\nD3,named,X2\nD3,,X2\n'
    vocabulary = read_vocabulary(spark, write_gzip(tmp_path / "v.csv.gz", lines))
    assert collect_multiset(vocabulary.node_names()) == {
        ("X1", "say hi"): 1,
        ("X2", None): 1,
    }


def test_strict_vocabulary_reader_raises_on_missing_field(spark, tmp_path):
    with pytest.raises(ValueError, match="line 2 "):
        read_vocabulary(spark, write_gzip(tmp_path / "v.csv.gz", "D1,n,X1\nD4,n,\n"))


def test_uncompressed_file_preserves_line_numbers_across_splits(spark, tmp_path):
    (tmp_path / "v.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = vocabulary_csv.read_lines(spark, str(tmp_path / "v.csv"))
        assert collect_dict(lines, "line_no", "line_text") == {
            n: str(n) for n in range(1, 1001)
        }


def test_load_vocabulary_classifies_lines_and_quarantines_rejects(
    store, tmp_path, caplog
):
    lines = ["D1,,X1", "  ", "D2,n", '"D1","",X1,more', "D1 ,,X1"]
    with caplog.at_level(logging.INFO, "arbordex"):
        status_df = load.load_vocabulary(
            store, write_gzip(tmp_path / "v.gz", "\n".join(lines))
        )
    statuses = collect_dict(status_df, "line_no", "status")
    assert statuses == {1: "ok", 2: "blank", 3: "rejected", 4: "repeat", 5: "ok"}
    assert set(collect_multiset(store.read("vocabulary"), "line_no")) == {
        (1,),
        (4,),
        (5,),
    }
    assert collect_multiset(store.read("quarantined_lines")) == {(3, "D2,n"): 1}
    assert "loaded 2 descriptors" in caplog.text


def test_reloading_citations_overwrites_table(spark, store, deliveries):
    parsed = citation_xml.read_deliveries(
        spark, deliveries, fields=citation_xml.ALL_FIELDS
    )
    load.load_citations(store, parsed)
    citations = load.load_citations(store, parsed)
    assert citations.count() == 6
    assert citations.filter("pmid = 102").first().headings[0] == (
        "D900004",
        "N",
        [("Q900001", "Y")],
    )


def test_strict_validation_writes_counts_and_quarantine_before_raising(
    spark, store, tmp_path
):
    path = write_delivery(
        tmp_path / "a.xml.gz", record_xml(1), record_xml(2), record_xml("x")
    )
    with pytest.raises(ValueError, match="bad_id"):
        load.validate_elements(
            store, citation_xml.read_deliveries(spark, path), strict=True
        )
    assert collect_dict(store.read("status_counts"), "status", "elements") == {
        "no_headings": 2,
        "bad_id": 1,
    }
    assert collect_multiset(store.read("quarantined_elements"), "xml_text") == {
        (record_xml("x"),): 1
    }


def test_compaction_deduplicates_valid_rows_and_partitions_by_branch(
    spark, store, tmp_path
):
    lines = [
        "1,D1,,A11.1",
        '1,D1,"",A11.1',
        "2,D1,Y,C04",
        ",D1,N,A11",
        "x,D1,N,A11",
        "3,D1",
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "a.csv").write_text("\n".join(lines * 2))
    for _ in range(2):
        summary = archive.compact_archive(store, str(tmp_path / "archive"))
    assert collect_multiset(summary) == {("A11", 4, 1, 1): 1, ("C04", 2, 1, 1): 1}
    assert collect_multiset(store.read("quarantined_rows"), "copies") == {(2,): 3}
    branch_df = report.open_annotations(spark, store.location, "A11")
    assert collect_multiset(branch_df) == {(1, "D1", None, "A11.1"): 1}
    assert "PartitionFilters: [(isnull(branch" in physical_plan(branch_df)


def test_repair_archive_is_idempotent(spark, store, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    assert not archive.repair_archive(
        store, tables.archive, tables.vocabulary
    ).isEmpty()
    null_key_df = tables.archive.filter("pmid IS NULL OR descriptor_ui IS NULL")
    assert collect_multiset(store.read("quarantined_rows")) == collect_multiset(
        null_key_df
    )
    assert ("D99",) in collect_multiset(
        store.read("quarantined_headings"), "descriptor_ui"
    )
    rerun_store = Store(spark, str(tmp_path / "again"))
    assert archive.repair_archive(
        rerun_store, store.read("annotations"), tables.vocabulary
    ).isEmpty()


def test_branch_reports_write_one_file_per_branch_in_rank_order(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    ranked = report.run_branch_reports(tables.archive, tables.vocabulary, str(tmp_path))
    rows = ranked.orderBy("place").collect()
    for branch in {row.branch for row in rows}:
        (text,) = read_csv_files(tmp_path / f"branch={branch}").values()
        nodes = [line.partition(",")[0] for line in text.splitlines()]
        assert nodes == [row.tree_number for row in rows if row.branch == branch]
