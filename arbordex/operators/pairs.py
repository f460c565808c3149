"""Generation of subject pairs within each row, for pairwise analyses.

The arrays hold descriptors or nodes, so the vocabulary size bounds their length; records are never
paired with each other here. Long arrays are split into chunks and repartitioned before the pairs
are generated, so no single task has to produce all the pairs of a long array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, size

from arbordex.session import task_count

CHUNK_SIZE = 64


def _distribute_chunks(df: DataFrame, array_col: str) -> DataFrame:
    starts = sequence(lit(1), size(array_col), lit(CHUNK_SIZE))
    return df.withColumn("_start", explode(starts)).repartition(
        task_count(df.sparkSession)
    )


def explode_pairs_within(
    df: DataFrame, array_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Explode `array_col` into one row per pair of elements, `left_col` being the earlier one."""
    chunks = _distribute_chunks(df.filter(size(array_col) > 1), array_col)
    left_items = posexplode(F.slice(array_col, "_start", CHUNK_SIZE)).alias(
        "_offset", left_col
    )
    right_items = F.slice(
        array_col, col("_start") + col("_offset") + 1, size(array_col)
    )
    pairs = chunks.select("*", left_items).withColumn(right_col, explode(right_items))
    return pairs.drop(array_col, "_start", "_offset")


def explode_pairs_between(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode each row's `left_col` and `right_col` arrays into their Cartesian product."""
    chunks = _distribute_chunks(
        df.filter((size(left_col) > 0) & (size(right_col) > 0)), left_col
    )
    left_items = explode(F.slice(left_col, "_start", CHUNK_SIZE))
    return (
        chunks.withColumn(left_col, left_items)
        .withColumn(right_col, explode(right_col))
        .drop("_start")
    )
