"""Read and write reports: one sorted, headerless CSV file of `node,name,count` per run.

A report has one row per node, so it scales with the hierarchy size, not the number of articles.
This keeps it small enough to write as a single file.
"""

from pyspark.sql import DataFrame, SparkSession

from arbordex import schemas
from arbordex.operators.reports import report_order
from arbordex.sources.annotation_csv import PRESERVE_WHITESPACE_OPTIONS, READ_OPTIONS

REPORT_COLUMNS = ["tree_number", "node_name", "articles"]


def write_report(report: DataFrame, folder: str) -> None:
    """Append the report as a single file sorted by `report_order`."""
    sorted_report = (
        report.select(*REPORT_COLUMNS)
        .repartition(1)
        .sortWithinPartitions(*report_order())
    )
    sorted_report.write.csv(
        folder, mode="append", lineSep="\n", **PRESERVE_WHITESPACE_OPTIONS
    )


def write_branch_reports(reports: DataFrame, folder: str) -> None:
    """Append one file sorted by `report_order` to each `branch=NAME` partition directory."""
    sorted_reports = (
        reports.select("branch", *REPORT_COLUMNS)
        .repartition("branch")
        .sortWithinPartitions("branch", *report_order())
    )
    sorted_reports.write.partitionBy("branch").csv(
        folder, mode="append", lineSep="\n", **PRESERVE_WHITESPACE_OPTIONS
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all report CSV files in a folder."""
    return spark.read.csv(folder, schemas.REPORT, mode="FAILFAST", **READ_OPTIONS)
