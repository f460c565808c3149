"""Report jobs that rank subtree nodes by distinct article count and write the results as CSV."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from arbordex import schemas
from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.jobs.intake import Intake
from arbordex.operators import reports
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.annotation_csv import read_annotations
from arbordex.sources.citation_xml import DEFAULT_RECORD_TAG
from arbordex.sources.report_csv import write_branch_reports, write_report
from arbordex.sources.tables import Tables
from arbordex.storage import filesystem
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize, new_location


def run_subtree_report(
    spark: SparkSession,
    source: str,
    vocabulary_path: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    strict: bool = False,
    preview: bool = False,
) -> str:
    """Build a subtree report from annotations and append it to the output as a single CSV file.

    `source` contains either CSV part files or a store with an `annotations` table. Returns the
    output directory, which defaults to SOURCE.ROOT. Set `preview` to print sample input rows first.
    """
    output = output or filesystem.with_suffix(source, root)
    vocabulary = Intake.for_output(spark, output, strict).vocabulary(vocabulary_path)
    annotations = open_annotations(spark, source, branch=root.partition(".")[0])
    if preview:
        reports.preview(annotations, root).show(
            2 * reports.PREVIEW_ROWS, truncate=False
        )
    write_report(reports.subtree_report(annotations, vocabulary, root), output)
    return output


def run_citation_report(
    spark: SparkSession,
    source: str,
    vocabulary_path: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    record_tag: str = DEFAULT_RECORD_TAG,
    strict: bool = False,
) -> str:
    """Build a report directly from citation XML, without writing intermediate annotations.

    Returns the output directory, which defaults to SOURCE.ROOT.
    """
    output = output or filesystem.with_suffix(source, root)
    intake = Intake.for_output(spark, output, strict)
    vocabulary = intake.vocabulary(vocabulary_path)
    citations = intake.citations(source, record_tag)
    write_report(reports.citation_report(citations, vocabulary, root), output)
    return output


def run_branch_reports(
    annotations: DataFrame, vocabulary: Vocabulary, output: str
) -> DataFrame:
    """Write a report for each top-level branch in a single pass and return all report rows."""
    is_branch_descendant = ~paths.is_top_level("tree_number") & (
        paths.branch("tree_number") != ""
    )
    counts = reports.count_articles(annotations.filter(is_branch_descendant))
    rank = row_number().over(
        Window.partitionBy("branch").orderBy(*reports.report_order())
    )
    ranked = materialize(
        reports.attach_names(counts, vocabulary)
        .select(paths.branch("tree_number").alias("branch"), "*")
        .withColumn("place", rank.cast("bigint"))
    )
    write_branch_reports(ranked, output)
    return ranked


def all_branch_reports_job(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Call `run_branch_reports` on the annotation archive in `data_dir`."""
    tables = Tables(spark, data_dir)
    output = location or new_location(spark, "branch-reports")
    return run_branch_reports(tables.archive, tables.vocabulary, output)


def open_annotations(
    spark: SparkSession, source: str, branch: str | None = None
) -> DataFrame:
    """Read annotations from a CSV directory or store. Setting `branch` may prune other branches."""
    store = Store(spark, source)
    if not store.parts("annotations"):
        return read_annotations(spark, source)
    annotations = store.read("annotations", f"{schemas.ANNOTATIONS}, branch string")
    if branch is not None:
        annotations = annotations.filter(
            col("branch").isNull() | (col("branch") == branch)
        )
    return annotations.drop("branch")
