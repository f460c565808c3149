"""Annotation jobs that transform citation XML into one row per heading and hierarchy node."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from arbordex.jobs.intake import Intake
from arbordex.operators.annotations import annotate
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources import citation_xml
from arbordex.sources.annotation_csv import write_annotations
from arbordex.sources.citation_xml import DEFAULT_RECORD_TAG
from arbordex.storage import filesystem
from arbordex.storage.store import Commit, Store
from arbordex.storage.workspace import materialize

log = logging.getLogger(__name__)

OUTPUT_SUFFIX = "msh"
FILES_PER_COMMIT = 5000

_FINISHED_FILES_SCHEMA = "file_name string, records bigint"


def run_annotate(
    spark: SparkSession,
    source: str,
    vocabulary_path: str,
    output: str | None = None,
    record_tag: str = DEFAULT_RECORD_TAG,
    strict: bool = False,
) -> str:
    """Annotate a directory of *.xml.gz files, or a single file, and append the result as CSV.

    Returns the output directory, which defaults to SOURCE.msh. Invalid elements and vocabulary
    lines are written to OUTPUT.quarantine.
    """
    output = output or filesystem.with_suffix(source, OUTPUT_SUFFIX)
    intake = Intake.for_output(spark, output, strict)
    vocabulary = intake.vocabulary(vocabulary_path)
    write_annotations(
        annotate(intake.citations(source, record_tag), vocabulary), output
    )
    return output


def run_resumable_annotate(
    store: Store,
    source: str,
    vocabulary_path: str,
    record_tag: str = DEFAULT_RECORD_TAG,
    files_per_commit: int = FILES_PER_COMMIT,
    max_commits: int | None = None,
) -> int:
    """Annotate the unprocessed files in a directory and return the number of files processed.

    Each batch atomically commits its annotations, quarantined elements and `finished_files`
    entries, so a rerun after any interruption processes exactly the remaining files.
    `max_commits` stops a run early, allowing a corpus to be processed over several runs.
    """
    finished_df = store.read("finished_files", _FINISHED_FILES_SCHEMA)
    source_files_df = citation_xml.list_deliveries(store.spark, source)
    pending_df = materialize(
        source_files_df.join(finished_df, "file_name", "left_anti")
    )
    if pending_df.isEmpty():
        return 0
    vocabulary = Intake.for_output(store.spark, store.location).vocabulary(
        vocabulary_path
    )
    last_path, file_count, commit_count = "", 0, 0
    while commit_count != max_commits:
        batch_df = (
            pending_df.filter(col("path") > last_path)
            .orderBy("path")
            .limit(files_per_commit)
        )
        if not (paths := [row.path for row in batch_df.collect()]):
            break
        parsed_df = materialize(
            citation_xml.read_deliveries(store.spark, paths, record_tag)
        )
        with store.commit() as commit:
            append_annotations(commit, parsed_df, vocabulary)
            commit.append("finished_files", _records_per_file(batch_df, parsed_df))
        last_path = paths[-1]
        file_count = file_count + len(paths)
        commit_count = commit_count + 1
        log.info("annotated %d files, up to %s", file_count, last_path)
    return file_count


def append_annotations(
    commit: Commit, parsed_df: DataFrame, vocabulary: Vocabulary
) -> None:
    """Append annotations for valid records and quarantine invalid elements in the given commit."""
    commit.append(
        "annotations",
        annotate(citation_xml.records(parsed_df), vocabulary, "file_name"),
    )
    commit.append("quarantined_elements", citation_xml.get_invalid_elements(parsed_df))
    citation_xml.warn_on_files_without_records(parsed_df)


def get_annotation_progress(store: Store) -> DataFrame:
    """Return record, annotation row and distinct annotated article counts per finished file."""
    counts_df = (
        store.read("annotations", "file_name string, pmid bigint")
        .groupBy("file_name")
        .agg(
            count("*").alias("annotation_rows"),
            count_distinct("pmid").alias("articles"),
        )
    )
    finished_df = store.read("finished_files", _FINISHED_FILES_SCHEMA)
    return finished_df.join(counts_df, "file_name", "left").fillna(0)


def _records_per_file(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    counts_df = (
        citation_xml.records(parsed_df)
        .groupBy("file_name")
        .agg(count("*").alias("records"))
    )
    return files_df.select("file_name").join(counts_df, "file_name", "left").fillna(0)
