"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from arbordex.analyses import analyses
from arbordex.plans import annotations
from arbordex.sources.tables import Tables
from tests.helpers import collect_multiset, physical_plan, settings


def get_analysis_plan(spark, name, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return physical_plan(analyses()[name](spark, folder))


def test_annotation_does_not_shuffle_citations(spark, sample_dir):
    plan = get_analysis_plan(spark, "catalogue_annotations", sample_dir)
    citations_side, _, vocabulary_side = plan.partition("BroadcastExchange")
    assert "citations.parquet" in citations_side and "Exchange" not in citations_side
    assert "citations.parquet" not in vocabulary_side


def test_report_prunes_columns_to_ids_and_descriptors(spark, sample_dir):
    read_schema = (
        "ReadSchema: struct<pmid:bigint,headings:array<struct<descriptor_ui:string>>>"
    )
    assert read_schema in get_analysis_plan(spark, "catalogue_report", sample_dir)


def test_subtree_filter_is_pushed_down_to_archive_scan(spark, sample_dir):
    plan = get_analysis_plan(spark, "archive_report", sample_dir)
    scan = "StringStartsWith(tree_number,A11.)], ReadSchema: struct<pmid:bigint,tree_number:string>"
    assert scan in plan


@pytest.mark.parametrize(
    "name",
    [
        "catalogue_report",
        "hierarchy_rollup",
        "subject_year_trend",
        "emerging_subjects",
        "branch_year_language_totals",
        "vocabulary_edition_impact",
        "fractional_subject_counts",
        "cross_subtree_matrix",
        "indexing_coverage",
        "redundant_headings",
    ],
)
def test_plan_has_one_pruned_citation_scan_and_one_pmid_shuffle(
    spark, sample_dir, name
):
    plan = get_analysis_plan(spark, name, sample_dir)
    (scan,) = re.findall(r"citations\.parquet.*", plan)
    assert not re.search("title|abstract_text|qualifiers", scan)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*pmid", plan)) == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


@pytest.mark.usefixtures("without_broadcasts")
def test_vocabulary_above_size_limit_is_not_broadcast(spark, sample_dir):
    assert "Broadcast" not in get_analysis_plan(spark, "catalogue_report", sample_dir)


def test_report_is_sorted_by_count_desc_then_tree_number(spark, sample_dir):
    rows = annotations.catalogue_report(spark, sample_dir).collect()
    assert rows == sorted(rows, key=lambda row: (-row.Count, row.TreeNumber))


def test_preview_includes_archive_rows_from_both_stages(spark, sample_dir):
    archive = collect_multiset(Tables(spark, sample_dir).archive)
    preview = collect_multiset(annotations.annotation_preview(spark, sample_dir))
    assert (
        sorted(row[0] for row in preview.elements())
        == ["input"] * 100 + ["subtree"] * 100
    )
    assert all(count <= archive[row[1:]] for row, count in preview.items())
    assert all(row[-1].startswith("A11.") for row in preview if row[0] == "subtree")
