"""Read citation deliveries from gzip XML files or tables with one top-level element per row.

Both produce one row per element with a `status`:

    ok, no_headings                  a record, with its pmid and the requested fields
    deletion                         a deletion notice, with its deleted_pmids
    other                            a well-formed element of another type
    malformed, missing_id, bad_id    an invalid element, with its xml_text

Each element is parsed independently. Spark's built-in XML reader stops at the first unclosed tag
in a file and silently drops the remaining records.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    monotonically_increasing_id,
    raise_error,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from arbordex.session import task_count
from arbordex.sources import (
    backlog,
    xml_batches,
    xml_framing,
    xml_records,
    xml_structure,
)
from arbordex.sources.xml_records import ALL_FIELDS, HEADING_FIELDS, Field
from arbordex.storage import filesystem

log = logging.getLogger(__name__)

DEFAULT_RECORD_TAG = "ArticleRecord"
DELIVERY_FILES = "*.xml.gz"
PIECE_SEPARATOR = xml_batches.PIECE_SEPARATOR.decode()
RECORD_STATUSES = ["ok", "no_headings"]
ERROR_STATUSES = ["malformed", "missing_id", "bad_id"]

# Smaller gzip files are parsed without repartitioning, regardless of their share of the input.
MIN_SPREAD_BYTES = 2 * 1024 * 1024

_PROVENANCE_FIELDS = "file_name string, element_no bigint"

# Pickle the executor-side modules by value, so executors do not need the package installed.
for _module in (backlog, xml_batches, xml_framing, xml_records, xml_structure):
    cloudpickle.register_pickle_by_value(_module)

Source = str | Sequence[str]


def list_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List the path, file_name and length of each file in `source` without reading its content."""
    files = _load(spark, "binaryFile", source)
    return files.select(
        "path", substring_index("path", "/", -1).alias("file_name"), "length"
    )


def read_deliveries(
    spark: SparkSession,
    source: Source,
    record_tag: str = DEFAULT_RECORD_TAG,
    fields: Sequence[Field] = HEADING_FIELDS,
) -> DataFrame:
    """Parse every element in a folder's *.xml.gz files, a single file or a list of files.

    Each row includes its file_name and an element_no that increases within the file. Files are
    streamed, never fully loaded into memory. A gzip file must be decompressed by a single task, but
    if it exceeds one task's share of the input, its elements are repartitioned across all tasks
    for the much more expensive parsing step.
    """
    parsed_dfs = (
        parse_pieces(chunks, record_tag, fields, spread)
        for chunks, spread in _read_pieces(spark, source)
    )
    return reduce(DataFrame.union, parsed_dfs)


def read_elements(
    spark: SparkSession, source: Source, record_tag: str = DEFAULT_RECORD_TAG
) -> DataFrame:
    """Like `read_deliveries`, but return each element unparsed in the binary xml_text column."""
    element_dfs = (
        _extract_elements(chunks, record_tag, spread)
        for chunks, spread in _read_pieces(spark, source)
    )
    return reduce(DataFrame.union, element_dfs)


def as_pieces(lines: DataFrame) -> DataFrame:
    """Convert text read with `lineSep` set to PIECE_SEPARATOR into (file_path, piece) rows."""
    return lines.select(
        "_metadata.file_path", col("value").cast("binary").alias("piece")
    )


def parse_pieces(
    chunks: DataFrame, record_tag: str, fields: Sequence[Field], spread: bool = False
) -> DataFrame:
    """Parse the elements in a batch or streaming DataFrame returned by `as_pieces`.

    If `spread` is set, elements are first repartitioned across all tasks; otherwise there is no
    shuffle.
    """
    if spread:
        return parse_elements(
            _extract_elements(chunks, record_tag, spread), record_tag, fields
        )
    parse_batches, parsed_schema = _build_batch_parser(record_tag, fields)
    frame_batches = partial(xml_batches.frame, record_tag=record_tag)
    schema = StructType([*StructType.fromDDL(_PROVENANCE_FIELDS), *parsed_schema])
    return chunks.mapInArrow(
        lambda batches: parse_batches(frame_batches(batches)), schema
    )


def parse_elements(
    elements: DataFrame,
    record_tag: str = DEFAULT_RECORD_TAG,
    fields: Sequence[Field] = HEADING_FIELDS,
) -> DataFrame:
    """Parse the element in each row's xml_text. The other columns pass through."""
    parse_batches, parsed_schema = _build_batch_parser(record_tag, fields)
    schema = StructType([*elements.drop("xml_text").schema, *parsed_schema])
    binary_elements = elements.withColumn("xml_text", col("xml_text").cast("binary"))
    return binary_elements.mapInArrow(parse_batches, schema)


def records(parsed: DataFrame) -> DataFrame:
    """Return the valid records among the parsed elements as citation rows."""
    valid_records = parsed.where(col("status").isin(RECORD_STATUSES))
    return valid_records.drop("status", "deleted_pmids", "xml_text")


def get_invalid_elements(parsed: DataFrame) -> DataFrame:
    """Return the invalid elements to quarantine, with their provenance, status and raw XML."""
    invalid_elements = parsed.where(col("status").isin(ERROR_STATUSES))
    return invalid_elements.drop(
        "pmid", "deleted_pmids", *(field.name for field in ALL_FIELDS)
    )


def fail_on_invalid_elements(parsed: DataFrame) -> None:
    """Raise ValueError if any element is invalid."""
    if invalid_row := get_invalid_elements(parsed).drop("xml_text").first():
        raise ValueError(f"faulty XML element: {invalid_row.asDict()}")


def warn_on_files_without_records(
    elements: DataFrame, is_record: Column | None = None
) -> None:
    """Warn about each file that has elements but no records, which suggests a wrong record tag."""
    if is_record is None:
        is_record = col("status").isin(*RECORD_STATUSES, "missing_id", "bad_id")
    record_counts = elements.groupBy("file_name").agg(
        count_if(is_record).alias("records")
    )
    for row in record_counts.where(col("records") == 0).toLocalIterator():
        log.warning("%s has elements, but none with the record tag", row.file_name)


def read_citations(
    spark: SparkSession,
    source: Source,
    record_tag: str = DEFAULT_RECORD_TAG,
    fields: Sequence[Field] = HEADING_FIELDS,
) -> DataFrame:
    """Read citation records from `source`. Any invalid element fails the read."""
    parsed = read_deliveries(spark, source, record_tag, fields)
    message = format_string("%s element %d in %s", "status", "element_no", "file_name")
    status = when(col("status").isin(ERROR_STATUSES), raise_error(message))
    return records(parsed.withColumn("status", status.otherwise(col("status"))))


def _read_pieces(spark: SparkSession, source: Source) -> list[tuple[DataFrame, bool]]:
    """Read all files into chunk DataFrames, each paired with whether to repartition its elements."""
    files = list_deliveries(spark, source)
    is_splittable = ~col("path").endswith(".gz")
    file_stats = files.agg(F.sum("length"), F.max("length"), count_if(is_splittable))
    total_bytes, max_file_bytes, num_splittable = (
        value or 0 for value in file_stats.first()
    )
    if total_bytes == 0:
        log.warning("found no deliveries in %s", source)
    bytes_per_task = max(total_bytes // task_count(spark), MIN_SPREAD_BYTES)
    lines = _load(spark, "text", source, lineSep=PIECE_SEPARATOR)
    if num_splittable:
        # An input split may start inside an XML comment, so reassemble each file's splits in order.
        sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
        keyed_lines = lines.select("_metadata", "value", sort_key.alias("place"))
        lines_by_file = keyed_lines.repartition("_metadata.file_path")
        return [
            (
                as_pieces(
                    lines_by_file.sortWithinPartitions("_metadata.file_path", "place")
                ),
                True,
            )
        ]
    if max_file_bytes <= bytes_per_task:
        return [(as_pieces(lines), False)]
    is_large = col("_metadata.file_size") > bytes_per_task
    return [
        (as_pieces(lines.where(~is_large)), False),
        (as_pieces(lines.where(is_large)), True),
    ]


def _extract_elements(chunks: DataFrame, record_tag: str, spread: bool) -> DataFrame:
    frame_batches = partial(xml_batches.frame, record_tag=record_tag)
    elements = chunks.mapInArrow(
        frame_batches, f"{_PROVENANCE_FIELDS}, xml_text binary"
    )
    num_partitions = task_count(chunks.sparkSession)
    return (
        elements.repartition(num_partitions, "file_name", "element_no")
        if spread
        else elements
    )


def _build_batch_parser(
    record_tag: str, fields: Sequence[Field]
) -> tuple[partial, StructType]:
    parsed_schema = StructType.fromDDL(xml_records.parsed_schema(fields))
    options = {
        "record_tag": record_tag,
        "fields": fields,
        "parsed_type": to_arrow_type(parsed_schema),
    }
    return partial(xml_batches.parse, **options), parsed_schema


def _load(
    spark: SparkSession, file_format: str, source: Source, **options: str
) -> DataFrame:
    reader = spark.read.format(file_format).options(**options)
    if isinstance(source, str) and not filesystem.is_file(spark, source):
        return reader.option("pathGlobFilter", DELIVERY_FILES).load(source)
    file_paths = [source] if isinstance(source, str) else source
    return reader.load([filesystem.escape_glob(path) for path in file_paths])
