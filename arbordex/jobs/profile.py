"""Profiles the structure of incoming XML files to detect schema drift before annotation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from arbordex.sources import citation_xml
from arbordex.sources.citation_xml import DEFAULT_RECORD_TAG
from arbordex.sources.tables import Tables
from arbordex.sources.xml_structure import METRIC_COLUMNS, count_paths
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize


def profile_structure(
    store: Store, elements: DataFrame, record_tag: str = DEFAULT_RECORD_TAG
) -> DataFrame:
    """Publish and return `structure_profile`: one row per file and element or attribute path.

    Each row has the number of top-level elements containing the path, its total occurrences, its
    maximum occurrences per parent, and its non-empty and numeric value counts. Malformed `elements`
    (file_name, xml_text) go to `quarantined_elements`, and files with no records are logged.
    """
    schema = elements.withColumn(
        "xml_text", col("xml_text").cast("binary")
    ).schema.toNullable()
    binary_elements = elements.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
    schema.add("xml_path", "string")
    for metric in METRIC_COLUMNS:
        schema.add(metric, "long")
    count_fn = partial(count_paths, schema=to_arrow_schema(schema))
    path_counts = materialize(binary_elements.mapInArrow(count_fn, schema))

    has_path = col("xml_path").isNotNull()
    agg_exprs = (
        (F.max if name == "max_per_parent" else F.sum)(name).alias(name)
        for name in METRIC_COLUMNS
    )
    profile = (
        path_counts.where(has_path).groupBy("file_name", "xml_path").agg(*agg_exprs)
    )
    malformed = path_counts.where(~has_path).withColumn(
        "xml_text", col("xml_text").cast("string")
    )
    with store.commit() as commit:
        commit.replace("structure_profile", profile)
        commit.replace("quarantined_elements", malformed.select(*elements.columns))
    citation_xml.warn_on_files_without_records(
        path_counts, col("xml_path") == record_tag
    )
    return store.read("structure_profile")


def xml_structure_profile_job(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    record_tag: str = DEFAULT_RECORD_TAG,
) -> DataFrame:
    """Run `profile_structure` on the XML elements table in `data_dir`."""
    store = Store.at(spark, location, "structure-profile")
    return profile_structure(store, Tables(spark, data_dir).elements, record_tag)
