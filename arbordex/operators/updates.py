"""Operators for the update feed: article upserts and deletes, possibly late or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from arbordex.operators.joins import join_lookup
from arbordex.operators.ranking import add_row_numbers
from arbordex.storage.workspace import materialize

REVISION_ORDER = ["revised_at", "update_id"]


def is_deletion() -> Column:
    """Return whether an update is a delete. All other kinds contain the full new record."""
    return col("change_kind") == "delete"


def revision_sort_key() -> Column:
    """Return a key that sorts an article's updates in revision order, null timestamps first."""
    return struct(*REVISION_ORDER)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each article."""
    latest = max_by(struct(*updates.columns), revision_sort_key()).alias("winner")
    return updates.groupBy("pmid").agg(latest).select("winner.*")


def split_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed by received_at into consecutive batches of roughly equal size."""
    arrival = unix_micros("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (updates.agg(percentile_approx(arrival, quantiles)).first()[0] or [])[
        :-1
    ]
    batch_no = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [updates.filter(batch_no == i) for i in range(num_batches)]


def build_heading_history(
    citations: DataFrame, updates: DataFrame, run_steps: int = 4096
) -> DataFrame:
    """Build an SCD Type 2 history with one row per article, descriptor and validity interval.

    added_by and valid_from identify the update that opened the interval (null for the baseline).
    removed_by and valid_to identify the one that closed it (null while it is open). Only articles
    with updates are sequenced, in chunks of `run_steps` updates. The chunk size does not affect
    the result.
    """
    baseline = materialize(
        citations.select(
            "pmid", explode("headings.descriptor_ui").alias("descriptor_ui")
        )
        .dropna()
        .distinct()
    )
    states = materialize(
        add_row_numbers(_update_states(updates), ["pmid"], REVISION_ORDER, "step")
    )
    updated_pmids = states.filter(col("step") == 1).select("pmid")
    initial_states = (
        baseline.join(updated_pmids, "pmid", "left_semi")
        .groupBy("pmid")
        .agg(collect_list("descriptor_ui").alias("descriptors"), lit(0).alias("step"))
    )
    histories = states.unionByName(initial_states, allowMissingColumns=True)
    multi_chunk_pmids = states.filter(col("step") == run_steps).select("pmid")
    changes = _number_changes(histories, multi_chunk_pmids, run_steps)
    unchanged = baseline.join(updated_pmids, "pmid", "left_anti").withColumn(
        "spell", lit(1)
    )
    return _build_validity_intervals(changes).unionByName(
        unchanged, allowMissingColumns=True
    )


def headings_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the (pmid, descriptor_ui) pairs from `build_heading_history` valid at `timestamp`."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("removed_by").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select("pmid", "descriptor_ui")


def _update_states(updates: DataFrame) -> DataFrame:
    descriptor_ids = when(~is_deletion(), array_compact("headings.descriptor_ui"))
    descriptors = coalesce(descriptor_ids, array()).alias("descriptors")
    return updates.select("pmid", *REVISION_ORDER, descriptors).distinct()


def _descriptor_changes(states: DataFrame) -> DataFrame:
    """Return one row for each descriptor added or removed at each step."""
    previous = states.select(
        "pmid", (col("step") + 1).alias("step"), col("descriptors").alias("previous")
    )
    before = coalesce("previous", array())
    changed = concat(
        array_except("descriptors", before), array_except(before, "descriptors")
    )
    return states.join(previous, ["pmid", "step"], "left").select(
        "pmid", "step", *REVISION_ORDER, explode(changed).alias("descriptor_ui")
    )


def _number_changes(
    states: DataFrame, multi_chunk_pmids: DataFrame, run_steps: int
) -> DataFrame:
    """Number each descriptor's changes chunk by chunk. Only `multi_chunk_pmids` need offsets."""
    keys = ["pmid", "descriptor_ui"]
    chunk = floor(col("step") / run_steps).alias("run")
    row_in_chunk = row_number().over(Window.partitionBy(*keys, "run").orderBy("step"))
    changes = (
        _descriptor_changes(states)
        .select("*", chunk)
        .withColumn("change_no", row_in_chunk)
    )
    if multi_chunk_pmids.isEmpty():
        return changes
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("run"))
    offsets = (
        _descriptor_changes(
            join_lookup(states, multi_chunk_pmids, ["pmid"], "left_semi")
        )
        .groupBy(*keys, chunk)
        .count()
        .select(*keys, "run", (running_total - col("count")).alias("earlier"))
    )
    change_no = col("change_no") + zeroifnull("earlier")
    return changes.join(offsets, [*keys, "run"], "left").withColumn(
        "change_no", change_no
    )


def _build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Pair alternating adds and removes into intervals: odd changes open, even changes close."""
    is_start = col("change_no") % 2 == 1
    interval_no = ceil(col("change_no") / 2).cast("int").alias("spell")
    return changes.groupBy("pmid", "descriptor_ui", interval_no).agg(
        F.max(when(is_start, col("update_id"))).alias("added_by"),
        F.max(when(is_start, col("revised_at"))).alias("valid_from"),
        F.max(when(~is_start, col("update_id"))).alias("removed_by"),
        F.max(when(~is_start, col("revised_at"))).alias("valid_to"),
    )
