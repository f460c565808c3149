"""Schemas of the tables and files that the library reads."""

from pyspark.sql import DataFrame

QUALIFIERS = "array<struct<qualifier_ui: string, major_topic: string>>"
HEADINGS = f"array<struct<descriptor_ui: string, major_topic: string, qualifiers: {QUALIFIERS}>>"
PLAIN_HEADINGS = "array<struct<descriptor_ui: string, major_topic: string>>"

_RECORD_CONTENT_FIELDS = (
    "pmid_version int, journal_id string, pub_year int, lang string, title string, "
    f"abstract_text string, headings {HEADINGS}"
)

CITATIONS = f"pmid bigint, {_RECORD_CONTENT_FIELDS}"
UPDATES = (
    "update_id bigint, pmid bigint, change_kind string, revised_at timestamp, "
    f"received_at timestamp, {_RECORD_CONTENT_FIELDS}"
)
LINKS = "pmid bigint, ref_type string, ref_pmid bigint"
ELEMENTS = "element_id bigint, file_name string, received_at timestamp, xml_text string"
ANNOTATIONS = (
    "pmid bigint, descriptor_ui string, major_topic string, tree_number string"
)
REPORT = "tree_number string, node_name string, articles bigint"
VOCABULARY = (
    "line_no bigint, descriptor_ui string, descriptor_name string, tree_number string"
)
VOCABULARY_LINES = "line_no bigint, line_text string"
SEARCHES = "search_id bigint, all_of array<string>, any_of array<string>, none_of array<string>"

# Column names used by downstream consumers of the headerless CSV files.
PUBLISHED_NAMES = {
    "pmid": "PMID",
    "descriptor_ui": "MeSH",
    "major_topic": "MajorTopic",
    "tree_number": "TreeNumber",
    "tree_numbers": "TreeNumbers",
    "node_name": "Name",
    "articles": "Count",
}


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename annotation and report columns to the names used by downstream consumers."""
    return df.withColumnsRenamed(PUBLISHED_NAMES)
