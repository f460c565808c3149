"""Incremental merge jobs that apply the update feed to stored records, annotations and counts.

Each store tracks the last update applied to each article, including deletes, in `applied_updates`.
Updates that are not newer are ignored, so merges are idempotent and batches may arrive out of
order. Each merge is one atomic commit: an interrupted job leaves either the old or the new state.

A store is tied to the vocabulary it was loaded with; load a new store for a new edition.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit

from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.operators.annotations import ANNOTATION_COLUMNS, annotate
from arbordex.operators.articles import article_outlines, get_latest_records
from arbordex.operators.outlines import count_node_changes, count_articles_per_node
from arbordex.operators.reports import attach_names
from arbordex.operators.updates import (
    REVISION_ORDER,
    build_heading_history,
    is_deletion,
    revision_sort_key,
    split_by_arrival,
    get_latest_updates,
)
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.article_table import ArticleLog, ArticleBatch, ArticleTable
from arbordex.storage.store import Commit, Store
from arbordex.storage.workspace import materialize

SUBJECT_UPDATE_COLUMNS = ["pmid", *REVISION_ORDER, "change_kind", "headings"]

_APPLIED_UPDATES_SCHEMA = "pmid bigint, revised_at timestamp, update_id bigint"


@dataclass(frozen=True)
class StoredCatalogue:
    """Stores the full current record for each article, along with its source update_id."""

    store: Store

    def load(self, citations: DataFrame) -> None:
        """Initialize the store with the latest version of each baseline article."""
        records = get_latest_records(citations).withColumn(
            "update_id", lit(None).cast("bigint")
        )
        with self.store.commit(0) as commit:
            self._table.load(commit, records)

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of upserts and deletes."""
        pending_updates = _get_latest_unapplied_updates(self.store, updates)
        records = pending_updates.rows.filter(~is_deletion()).select(
            *self.read().columns
        )
        with self.store.commit() as commit:
            _apply_updates(commit, self._table, pending_updates, records)

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._table.read()

    @property
    def _table(self) -> ArticleTable:
        return ArticleTable(self.store, "records", ranged=False)


@dataclass(frozen=True)
class StoredAnnotations:
    """Stores the catalogue's annotations, including duplicates."""

    store: Store
    vocabulary: Vocabulary

    def load(self, citations: DataFrame) -> None:
        """Initialize the store with the annotations of every baseline record."""
        with self.store.commit(0) as commit:
            self._table.load(commit, annotate(citations, self.vocabulary))

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of updates and return each annotation's row count delta as row_change."""
        pending_updates = _get_latest_unapplied_updates(
            self.store, updates.select(*SUBJECT_UPDATE_COLUMNS)
        )
        old = self._table.read(pending_updates)
        new = annotate(pending_updates.rows.filter(~is_deletion()), self.vocabulary)
        with self.store.commit() as commit:
            _apply_updates(commit, self._table, pending_updates, new)
        return (
            _build_signed_deltas(old, new)
            .groupBy(*ANNOTATION_COLUMNS)
            .agg(F.sum("sign").alias("row_change"))
            .filter(col("row_change") != 0)
        )

    def read(self) -> DataFrame:
        """Return the current annotations."""
        return self._table.read()

    @property
    def _table(self) -> ArticleTable:
        return ArticleTable(self.store, "article_annotations")


@dataclass(frozen=True)
class StoredReport:
    """Stores distinct article counts per node below `root`, or for all branches if it is None.

    Article outlines are stored alongside the counts. A merge expands only the changed articles
    to nodes, subtracting their previous contributions and adding their new ones.
    """

    store: Store
    vocabulary: Vocabulary
    root: str | None = None

    def load(self, citations: DataFrame) -> None:
        """Initialize the store from the baseline, combining all records of each article."""
        outlines = materialize(self._outlines(citations))
        counts = count_articles_per_node(outlines, self.root)
        with self.store.commit(0) as commit:
            self._table.load(commit, outlines)
            commit.replace("report", attach_names(counts, self.vocabulary))

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of updates; return count_before, gained, lost and count_after per node."""
        with self.store.commit() as commit:
            return self.merge_in(commit, updates)

    def merge_in(self, commit: Commit, updates: DataFrame) -> DataFrame:
        """Run `merge` within an existing commit, which the caller must publish."""
        pending_updates = _get_latest_unapplied_updates(
            self.store, updates.select(*SUBJECT_UPDATE_COLUMNS)
        )
        old = self._table.read(pending_updates)
        new = materialize(self._outlines(pending_updates.rows.filter(~is_deletion())))
        changes = materialize(
            attach_names(self._count_changes(old, new), self.vocabulary)
        )
        nonempty_nodes = changes.filter(col("count_after") > 0)
        _apply_updates(commit, self._table, pending_updates, new)
        article_count = col("count_after").alias("articles")
        commit.replace(
            "report", nonempty_nodes.select("tree_number", "node_name", article_count)
        )
        return changes

    def read(self) -> DataFrame:
        """Return the current (tree_number, node_name, articles) rows."""
        return self.store.read("report")

    def _count_changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        articles = old.toDF("pmid", "old").join(new.toDF("pmid", "new"), "pmid", "full")
        deltas = count_node_changes(articles, self.root).select(
            "tree_number", "gained", "lost"
        )
        return (
            self.read()
            .select("tree_number", col("articles").alias("count_before"))
            .join(deltas, "tree_number", "full")
            .fillna(0)
            .withColumn(
                "count_after", col("count_before") + col("gained") - col("lost")
            )
        )

    def _outlines(self, records: DataFrame) -> DataFrame:
        return article_outlines(records, self.vocabulary, self.root)

    @property
    def _table(self) -> ArticleTable:
        # The name includes the root so that merging with another root fails instead of miscounting.
        return ArticleTable(
            self.store, f"outlines_below_{self.root}" if self.root else "outlines"
        )


def _get_latest_unapplied_updates(store: Store, updates: DataFrame) -> ArticleBatch:
    """Return the latest update per article, excluding stale and already applied updates."""
    candidates = ArticleBatch(materialize(get_latest_updates(updates)))
    log = _get_applied_updates_log(store)
    if not store.parts(log.name):
        return candidates
    applied = (
        log.read(candidates)
        .groupBy("pmid")
        .agg(F.max(revision_sort_key()).alias("applied"))
    )
    is_new = col("applied").isNull() | (revision_sort_key() > col("applied"))
    pending_updates = (
        candidates.rows.join(applied, "pmid", "left").filter(is_new).drop("applied")
    )
    return ArticleBatch(materialize(pending_updates))


def _apply_updates(
    commit: Commit, table: ArticleTable, updates: ArticleBatch, rows: DataFrame
) -> None:
    table.revise(commit, updates, rows)
    _get_applied_updates_log(table.store).append(
        commit, updates.rows.select("pmid", *REVISION_ORDER)
    )


def _get_applied_updates_log(store: Store) -> ArticleLog:
    return ArticleLog(store, "applied_updates", _APPLIED_UPDATES_SCHEMA)


def _build_signed_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("sign", lit(-1)).unionByName(new.withColumn("sign", lit(1)))


def citation_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2, location: str | None = None
) -> DataFrame:
    """Merge the updates in `data_dir` into its catalogue in arrival order and return the result."""
    tables = Tables(spark, data_dir)
    catalogue = StoredCatalogue(Store.at(spark, location, "catalogue"))
    catalogue.load(tables.citations)
    for batch in split_by_arrival(tables.updates, batches):
        catalogue.merge(batch)
    heading_count = coalesce(array_size("headings"), lit(0)).alias("heading_count")
    return catalogue.read().select(
        "pmid",
        "update_id",
        "pmid_version",
        "journal_id",
        "pub_year",
        "title",
        heading_count,
    )


def annotation_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the baseline annotations for `data_dir`, then merge its updates into them."""
    tables = Tables(spark, data_dir)
    annotations = StoredAnnotations(
        Store.at(spark, location, "annotations"), tables.vocabulary
    )
    annotations.load(tables.citations)
    return annotations.merge(tables.updates)


def subtree_report_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    location: str | None = None,
) -> DataFrame:
    """Store the baseline subtree report for `data_dir`, then refresh it from the updates."""
    tables = Tables(spark, data_dir)
    report = StoredReport(Store.at(spark, location, "report"), tables.vocabulary, root)
    report.load(tables.citations)
    return report.merge(tables.updates)


def heading_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and publish the heading history table from the catalogue and updates in `data_dir`."""
    tables = Tables(spark, data_dir)
    history = build_heading_history(tables.citations, tables.updates)
    return Store.at(spark, location, "heading-history").publish(
        "heading_history", history
    )
