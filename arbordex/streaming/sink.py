"""Exactly-once sink that writes micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from arbordex.storage import filesystem
from arbordex.storage.store import Commit, Store
from arbordex.storage.workspace import scratch_scope


def write_to_store(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Commit, DataFrame], object],
    first_commit: int = 0,
) -> DataStreamWriter:
    """Return a writer that saves batch N as commit `first_commit` + N; the caller sets the trigger.

    Writes are idempotent: if Spark replays an already committed batch after a failure, nothing is
    written. The checkpoint is kept inside the store, so the two cannot get out of sync.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_number = first_commit + batch_id
        if commit_number <= store.last_commit():
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.commit(commit_number) as commit:
            write_batch(commit, batch)

    checkpoint_path = filesystem.join_path(store.location, "_checkpoint")
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch)


def run_available(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. A later call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
