"""Ranking and row numbering that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from arbordex.storage.workspace import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so large groups are reduced map-side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column `output_col`.

    Rows are range-partitioned evenly regardless of group boundaries, then numbered within each
    partition. Only a group that continues from an earlier partition needs an offset, so the
    broadcast offset table has at most one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_range": spark_partition_id(),
            }
        )
    )
    window_keys = ["_group", "_range"]
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = (
        partitioned.groupBy(*window_keys)
        .count()
        .select(*window_keys, (running_count - col("count")).alias("_offset"))
        .filter(col("_offset") > 0)
    )
    return (
        partitioned.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*window_keys).orderBy(*order_by)),
        )
        .join(broadcast(offsets), window_keys, "left")
        .select(
            *df.columns,
            (col(output_col) + coalesce("_offset", lit(0))).alias(output_col)
        )
    )


def assign_codes(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign a 0-based int `code` to each row of a vocabulary-sized table, sorted by `order_by`.

    Sets of codes are cheaper to shuffle and faster to intersect than sets of strings.
    """
    numbered = add_row_numbers(df, [], order_by, "code")
    return materialize(numbered.withColumn("code", (col("code") - 1).cast("int")))
