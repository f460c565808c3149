"""Jobs that validate input files once and publish them as typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    nullif,
    struct,
)

from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.jobs.intake import log_descriptor_count
from arbordex.operators.articles import article_outlines
from arbordex.operators.outlines import count_articles_per_node
from arbordex.operators.reports import attach_names
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources import citation_xml, vocabulary_csv
from arbordex.sources.citation_xml import DEFAULT_RECORD_TAG
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize


def load_vocabulary(store: Store, vocabulary_path: str) -> DataFrame:
    """Publish a vocabulary file as the tables `vocabulary` and `quarantined_lines`.

    Returns the status and parsed fields of every line.
    """
    lines_df = vocabulary_csv.read_lines(store.spark, vocabulary_path)
    parsed_df = materialize(
        vocabulary_csv.mark_duplicates(vocabulary_csv.parse_lines(lines_df))
    )
    with store.commit() as commit:
        commit.replace("vocabulary", vocabulary_csv.accepted_lines(parsed_df))
        commit.replace("quarantined_lines", vocabulary_csv.rejected_lines(parsed_df))
    log_descriptor_count(Vocabulary(store.read("vocabulary")), vocabulary_path)
    return parsed_df.select("line_no", "status", *vocabulary_csv.FIELDS)


def load_citations(store: Store, parsed_df: DataFrame) -> DataFrame:
    """Publish parsed elements as `citations` and `quarantined_elements`, and return `citations`.

    Headings and qualifiers remain nested, so all catalogue analyses can run on the result.
    """
    parsed_df = materialize(parsed_df)
    with store.commit() as commit:
        commit.replace("citations", citation_xml.records(parsed_df))
        commit.replace(
            "quarantined_elements", citation_xml.get_invalid_elements(parsed_df)
        )
    citation_xml.warn_on_files_without_records(parsed_df)
    return store.read("citations")


def validate_elements(
    store: Store, parsed_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Publish per-file `status_counts` and write invalid elements to `quarantined_elements`.

    Returns each element's status and ID. In strict mode, any invalid element raises ValueError
    after both tables have been written, so the failure can be diagnosed.
    """
    parsed_df = materialize(parsed_df)
    counts_df = parsed_df.groupBy("file_name", "status").agg(
        count("*").alias("elements")
    )
    with store.commit() as commit:
        commit.replace("status_counts", counts_df)
        commit.replace(
            "quarantined_elements", citation_xml.get_invalid_elements(parsed_df)
        )
    citation_xml.warn_on_files_without_records(parsed_df)
    if strict:
        citation_xml.fail_on_invalid_elements(parsed_df)
    return parsed_df.drop("deleted_pmids", "xml_text")


def reconcile_records(
    store: Store, parsed_df: DataFrame, source_order: Column
) -> DataFrame:
    """Publish the latest record per article as `live_records`, unless it was later deleted.

    `source_order` orders the elements as the source emitted them. `parsed_df` is read repeatedly.
    """
    events_df = parsed_df.select(
        explode(coalesce("deleted_pmids", array("pmid"))).alias("article"),
        source_order.alias("issued"),
        struct(*citation_xml.records(parsed_df).columns).alias("record"),
    )
    latest_df = events_df.groupBy("article").agg(
        max_by("record", "issued").alias("record")
    )
    with store.commit() as commit:
        commit.replace(
            "live_records", latest_df.select("record.*").filter(col("pmid").isNotNull())
        )
        commit.replace(
            "quarantined_elements", citation_xml.get_invalid_elements(parsed_df)
        )
    citation_xml.warn_on_files_without_records(parsed_df)
    return store.read("live_records")


def compare_live_counts(
    records_df: DataFrame,
    live_df: DataFrame,
    vocabulary: Vocabulary,
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """Compare article counts in all input records and live records for each node below `root`."""

    def count_articles(citations_df: DataFrame, count_column: str) -> DataFrame:
        counts_df = count_articles_per_node(
            article_outlines(citations_df, vocabulary, root), root
        )
        return counts_df.withColumnRenamed("articles", count_column)

    all_counts_df = count_articles(records_df, "all_articles")
    live_counts_df = count_articles(live_df, "live_articles")
    return attach_names(
        all_counts_df.join(live_counts_df, "tree_number", "left").fillna(0), vocabulary
    )


def citation_xml_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    record_tag: str = DEFAULT_RECORD_TAG,
) -> DataFrame:
    """Load the XML elements in a table directory and summarize each loaded record."""
    elements_df = Tables(spark, data_dir).elements
    parsed_df = citation_xml.parse_elements(
        elements_df, record_tag, citation_xml.ALL_FIELDS
    )
    descriptors = array_join("headings.descriptor_ui", " ")
    return load_citations(Store.at(spark, location, "citations"), parsed_df).select(
        "file_name",
        "pmid",
        "pmid_version",
        "journal_id",
        "pub_year",
        "title",
        coalesce(array_size("headings"), lit(0)).alias("heading_count"),
        nullif(descriptors, lit("")).alias("descriptors"),
    )


def citation_xml_validation(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    record_tag: str = DEFAULT_RECORD_TAG,
    strict: bool = False,
) -> DataFrame:
    """Run `validate_elements` on the XML elements in a table directory."""
    elements_df = Tables(spark, data_dir).elements.drop("received_at")
    parsed_df = citation_xml.parse_elements(elements_df, record_tag, fields=())
    return validate_elements(Store.at(spark, location, "validation"), parsed_df, strict)


def reconciled_xml_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    record_tag: str = DEFAULT_RECORD_TAG,
) -> DataFrame:
    """Reconcile the XML elements in a table directory and compare counts before and after."""
    tables = Tables(spark, data_dir)
    parsed_df = citation_xml.parse_elements(
        tables.elements, record_tag, citation_xml.ALL_FIELDS
    )
    parsed_df = materialize(parsed_df)
    live_df = reconcile_records(
        Store.at(spark, location, "live-records"), parsed_df, col("element_id")
    )
    return compare_live_counts(
        citation_xml.records(parsed_df), live_df, tables.vocabulary
    )
