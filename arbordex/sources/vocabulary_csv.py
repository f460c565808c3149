"""Vocabulary CSV reader: UTF-8 lines of `id,name,tree number`, no header, usually gzipped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    trim,
    when,
)

from arbordex.functions.text import parse_csv_fields
from arbordex.operators.vocabulary import Vocabulary
from arbordex.storage import filesystem
from arbordex.storage.workspace import materialize

FIELDS = ["descriptor_ui", "descriptor_name", "tree_number"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file as (line_no, line_text) rows, numbered from 1.

    Order matters because a later line renames a node. A gzip file is read as a single split. An
    uncompressed file may have several, so its lines are numbered per split and then offset.
    """
    if not filesystem.is_file(spark, path):
        raise FileNotFoundError(f"the vocabulary must be one existing file: {path}")
    lines = spark.read.schema("line_text string").text(filesystem.escape_glob(path))
    if path.endswith(".gz"):
        return lines.select(
            (monotonically_increasing_id() + 1).alias("line_no"), "line_text"
        )
    split_keys = ["file_path", "file_block_start"]
    lines = lines.select(
        *(col("_metadata")[name].alias(name) for name in split_keys),
        monotonically_increasing_id().alias("read_order"),
        "line_text",
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offset = F.sum("count").over(file_window) - col("count")
    offsets = (
        lines.groupBy(*split_keys).count().select(*split_keys, offset.alias("offset"))
    )
    split_line_no = row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    line_no = (col("offset") + split_line_no).alias("line_no")
    return lines.join(offsets, split_keys).select(line_no, "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the three fields and a status: 'blank', 'rejected' (no id or no tree number) or 'ok'."""
    is_blank = trim("line_text") == ""
    status = (
        when(is_blank, "blank")
        .when(col("descriptor_ui").isNull() | col("tree_number").isNull(), "rejected")
        .otherwise("ok")
    )
    return (
        lines.withColumn(
            "fields", when(~is_blank, parse_csv_fields("line_text", len(FIELDS)))
        )
        .withColumns({name: get("fields", index) for index, name in enumerate(FIELDS)})
        .withColumn("status", status)
        .drop("fields")
    )


def mark_duplicates(parsed: DataFrame) -> DataFrame:
    """Set the status to 'repeat' on valid lines that duplicate an earlier line's three fields."""
    first_line_no = F.min("line_no").over(Window.partitionBy(*FIELDS))
    is_duplicate = (col("status") == "ok") & (col("line_no") > first_line_no)
    return parsed.withColumn(
        "status", when(is_duplicate, "repeat").otherwise(col("status"))
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid vocabulary lines, including duplicates."""
    return parsed.filter(col("status").isin("ok", "repeat")).select("line_no", *FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text."""
    return parsed.filter(col("status") == "rejected").select("line_no", "line_text")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary file, raising ValueError if any line is rejected."""
    parsed = materialize(parse_lines(read_lines(spark, path)))
    fail_on_rejected_lines(parsed)
    return Vocabulary(accepted_lines(parsed))


def fail_on_rejected_lines(parsed: DataFrame) -> None:
    """Raise ValueError if any line was rejected."""
    if line := rejected_lines(parsed).first():
        raise ValueError(f"vocabulary line {line.line_no} lacks an id or a tree number")
