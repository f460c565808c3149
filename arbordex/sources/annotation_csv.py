"""Read and write annotations as headerless CSV part files of `article id,descriptor,flag,node`."""

from pyspark.sql import DataFrame, SparkSession

from arbordex import schemas
from arbordex.operators.annotations import ANNOTATION_COLUMNS

CSV_FILES = "*.csv"
UNPARSED_LINE = "unparsed_line"

# Spark trims fields on write by default, which would alter whitespace-padded ids and names.
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may contain line breaks. An explicit lineSep stops the reader from inferring the
# separator from such a field and from normalizing the embedded line breaks.
READ_OPTIONS = {"pathGlobFilter": CSV_FILES, "multiLine": True, "lineSep": "\n"}
# Multiline CSV files are not splittable, so cap each file at a size suitable for one task.
ROWS_PER_FILE = 4_000_000


def read_annotations(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read all annotation CSV files in a folder. A non-numeric article id fails the read."""
    return spark.read.csv(folder, schemas.ANNOTATIONS, mode="FAILFAST", **READ_OPTIONS)


def read_annotations_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_annotations`, but capture corrupt records in the unparsed_line column."""
    schema = f"{schemas.ANNOTATIONS}, {UNPARSED_LINE} string"
    return spark.read.csv(
        folder, schema, columnNameOfCorruptRecord=UNPARSED_LINE, **READ_OPTIONS
    )


def write_annotations(annotations: DataFrame, folder: str) -> None:
    """Append CSV part files in parallel, leaving existing files unchanged."""
    writer = annotations.select(*ANNOTATION_COLUMNS).write.mode("append")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder, lineSep="\n", **PRESERVE_WHITESPACE_OPTIONS
    )
