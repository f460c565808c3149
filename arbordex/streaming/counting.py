"""Exact distinct counts over an entire stream, using deduplication and running totals."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbordex.session import configure_rocksdb_state_store
from arbordex.storage.store import Store


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    State is unbounded, so this selects the disk-backed RocksDB state store unless the session has
    already configured one. Tasks deduplicate locally before the shuffle, which streaming
    `dropDuplicates` alone does not do, so a very frequent row cannot cause skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    configure_rocksdb_state_store(stream.sparkSession)
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def add_to_totals(
    store: Store, table: str, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the running totals in `table`, if it exists, plus a batch's increments."""
    current_totals = store.read(table, increments.schema.toNullable().toDDL())
    sum_exprs = (F.sum(name).alias(name) for name in increments.drop(*keys).columns)
    return current_totals.unionByName(increments).groupBy(*keys).agg(*sum_exprs)
