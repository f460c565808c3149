"""Streaming file sources for the delivery, annotation and update directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from arbordex import schemas
from arbordex.sources import citation_xml
from arbordex.sources.annotation_csv import READ_OPTIONS
from arbordex.sources.citation_xml import DEFAULT_RECORD_TAG


def read_delivery_stream(
    spark: SparkSession,
    input_dir: str,
    record_tag: str = DEFAULT_RECORD_TAG,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream parsed XML elements from the *.xml.gz files in a directory.

    A micro-batch usually has fewer files than the cluster has cores, so it is repartitioned.
    """
    lines = _build_stream_reader(spark, "value string", files_per_batch).text(
        input_dir,
        lineSep=citation_xml.PIECE_SEPARATOR,
        pathGlobFilter=citation_xml.DELIVERY_FILES,
    )
    fragments = citation_xml.as_pieces(lines)
    return citation_xml.parse_pieces(
        fragments, record_tag, citation_xml.HEADING_FIELDS, spread=True
    )


def read_element_stream(
    spark: SparkSession,
    input_dir: str,
    record_tag: str = DEFAULT_RECORD_TAG,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream parsed XML elements from Parquet files that hold one element per row."""
    elements = _build_stream_reader(spark, schemas.ELEMENTS, files_per_batch).parquet(
        input_dir
    )
    return citation_xml.parse_elements(elements, record_tag)


def read_annotation_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the CSV part files that annotation runs append to a directory."""
    reader = _build_stream_reader(spark, schemas.ANNOTATIONS, files_per_batch)
    return reader.csv(input_dir, mode="FAILFAST", **READ_OPTIONS)


def read_update_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream update messages from the Parquet files in a directory."""
    return _build_stream_reader(spark, schemas.UPDATES, files_per_batch).parquet(
        input_dir
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
