"""Streaming jobs over the update feed, whose messages can be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    create_map,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from arbordex.functions import times
from arbordex.jobs.merge import SUBJECT_UPDATE_COLUMNS, StoredReport
from arbordex.operators.joins import join_lookup
from arbordex.operators.search import SavedSearches
from arbordex.operators.updates import is_deletion
from arbordex.operators.vocabulary import Vocabulary
from arbordex.storage.article_table import ArticleLog, ArticleBatch, ArticleTable
from arbordex.storage.store import Commit, Store
from arbordex.storage.workspace import materialize
from arbordex.streaming.counting import add_to_totals, deduplicate_stream
from arbordex.streaming.sink import write_to_store

LATE_AFTER_HOURS = 48

_ALERTS_SCHEMA = "search_id bigint, pmid bigint"
_OBSERVATIONS_SCHEMA = "pmid bigint, revised_at timestamp, is_indexed boolean"


def maintain_counts(updates: DataFrame, report: StoredReport) -> DataStreamWriter:
    """Merge revisions and deletions into a report. Its baseline must already be loaded."""
    changes = updates.select(*SUBJECT_UPDATE_COLUMNS)
    return write_to_store(changes, report.store, report.merge_in, first_commit=1)


def monitor_weekly_activity(
    updates: DataFrame, store: Store, vocabulary: Vocabulary
) -> DataStreamWriter:
    """Maintain counts of updates, articles and late updates per week and branch in `activity`.

    A message counts toward its revision week, however late it arrives. It is exploded into an
    update row and an article row per branch, so one deduplication serves both distinct counts.
    """
    is_late = (
        times.micros_between("revised_at", "received_at")
        > LATE_AFTER_HOURS * times.MICROS_PER_HOUR
    )
    update_kind = when(is_late, "late update").otherwise("update")
    ids_by_kind = create_map(update_kind, "update_id", lit("article"), "pmid")
    branches = materialize(
        vocabulary.branches().withColumnRenamed("tree_number", "branch")
    )
    week_start = times.utc_week_start("revised_at").alias("week_start")
    observations = (
        _filter_timestamped_revisions(updates)
        .withColumn("descriptor_ui", explode("headings.descriptor_ui"))
        .join(vocabulary.lookup(branches), "descriptor_ui")
        .select(week_start, "branch", explode(ids_by_kind).alias("kind", "id"))
    )
    keys = ["week_start", "branch"]
    kind = col("kind")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        batch_counts = batch.groupBy(*keys).agg(
            count_if(kind != "article").alias("updates"),
            count_if(kind == "article").alias("articles"),
            count_if(kind == "late update").alias("late_updates"),
        )
        commit.replace("activity", add_to_totals(store, "activity", batch_counts, keys))

    return write_to_store(deduplicate_stream(observations), store, write_batch)


def raise_search_alerts(
    updates: DataFrame, store: Store, searches: SavedSearches
) -> DataStreamWriter:
    """Append (search_id, pmid) to `alerts` the first time an article's update matches a search."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        matches = searches.match(batch, keys=("update_id", "pmid")).drop("update_id")
        matches = materialize(matches.distinct())
        alert_log = ArticleLog(store, "alerts", _ALERTS_SCHEMA)
        existing_alerts = alert_log.read(
            ArticleBatch(matches.select("pmid").distinct())
        )
        alert_log.append(
            commit, matches.join(existing_alerts, matches.columns, "left_anti")
        )

    revisions = updates.filter(~is_deletion()).select("update_id", "pmid", "headings")
    return write_to_store(revisions, store, write_batch)


def track_indexing_delay(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Track, per article that arrived without headings, when it first lacked and then gained them.

    A late message can move either timestamp earlier, so all observations are retained and each
    article in a batch is recomputed from its history. Read the result with `read_indexing_delays`.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        new_observations = materialize(batch.distinct())
        articles = ArticleBatch(new_observations.select("pmid").distinct())
        observation_log = ArticleLog(store, "sightings", _OBSERVATIONS_SCHEMA)
        history = observation_log.read(articles).unionByName(new_observations)
        observation_log.append(commit, new_observations)
        ArticleTable(store, "delays").revise(
            commit, articles, _compute_indexing_delays(materialize(history))
        )

    is_indexed = array_max("headings.descriptor_ui").isNotNull().alias("is_indexed")
    observations = _filter_timestamped_revisions(updates).select(
        "pmid", "revised_at", is_indexed
    )
    return write_to_store(observations, store, write_batch)


def read_indexing_delays(store: Store) -> DataFrame:
    """Return the current (pmid, waiting_since, indexed_at, delay_seconds) rows."""
    return ArticleTable(store, "delays").read()


def _filter_timestamped_revisions(updates: DataFrame) -> DataFrame:
    return updates.filter(~is_deletion() & col("revised_at").isNotNull())


def _compute_indexing_delays(observations: DataFrame) -> DataFrame:
    unindexed = observations.filter(~col("is_indexed"))
    wait_starts = unindexed.groupBy("pmid").agg(
        F.min("revised_at").alias("waiting_since")
    )
    is_indexed_since_start = col("is_indexed") & (
        col("revised_at") >= col("waiting_since")
    )
    return (
        join_lookup(observations, wait_starts, ["pmid"])
        .groupBy("pmid", "waiting_since")
        .agg(F.min(when(is_indexed_since_start, col("revised_at"))).alias("indexed_at"))
        .withColumn(
            "delay_seconds", times.whole_seconds_between("waiting_since", "indexed_at")
        )
    )
