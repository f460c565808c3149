"""Streaming versions of the annotation and report jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.jobs.annotate import append_annotations
from arbordex.operators.reports import attach_names, filter_subtree
from arbordex.operators.vocabulary import Vocabulary
from arbordex.storage.store import Commit, Store
from arbordex.storage.workspace import materialize
from arbordex.streaming.counting import add_to_totals, deduplicate_stream
from arbordex.streaming.sink import write_to_store


def annotate_deliveries(
    parsed: DataFrame, store: Store, vocabulary: Vocabulary
) -> DataStreamWriter:
    """Append each micro-batch of parsed elements to `annotations` and `quarantined_elements`."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        append_annotations(commit, materialize(batch), vocabulary)

    return write_to_store(parsed, store, write_batch)


def maintain_subtree_report(
    annotations: DataFrame,
    store: Store,
    vocabulary: Vocabulary,
    root: str = DEFAULT_ROOT,
) -> DataStreamWriter:
    """Maintain the distinct article count for each node under `root` in the `report` table.

    Spark's state store deduplicates (node, article) pairs, so each batch only increments counts.
    """
    node_articles = filter_subtree(annotations, root).select("tree_number", "pmid")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        increments = batch.groupBy("tree_number").agg(count("pmid").alias("articles"))
        totals = add_to_totals(store, "report", increments, ["tree_number"])
        commit.replace("report", attach_names(totals, vocabulary))

    return write_to_store(deduplicate_stream(node_articles), store, write_batch)
