"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    shiftrightunsigned,
    xxhash64,
)

from arbordex.operators.joins import join_lookup
from arbordex.operators.ranking import top_per_group
from arbordex.storage.workspace import materialize

_UNIFORM_BITS = 53


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1). Unlike `rand`, the result is stable across task retries."""
    return shiftrightunsigned(hash_col, 64 - _UNIFORM_BITS) / float(1 << _UNIFORM_BITS)


def in_one_wave(summary: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, for samples or aggregates bounded by model size."""
    return summary.coalesce(summary.sparkSession.sparkContext.defaultParallelism)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest content hashes, ordered by hash."""
    sample_key = hash_to_uniform(xxhash64(*df.columns))
    # Prefilter so that each task does not send its own top `limit` rows to the final task.
    candidates = df.filter(sample_key * df.count() < 2 * limit)
    return candidates.orderBy(sample_key).limit(limit)


def bounded_sample_per_group(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows per group, with their rank by hash in `place`."""
    row_hash = xxhash64(*df.columns)
    sample_key = hash_to_uniform(row_hash)
    # Duplicates share a hash, so counting them could filter out a group with few distinct rows.
    group_sizes = df.groupBy(group_col).agg(
        approx_count_distinct(row_hash).alias("size")
    )
    joined_df = join_lookup(df, materialize(in_one_wave(group_sizes)), [group_col])
    candidates = joined_df.filter(sample_key * col("size") < 2 * limit).select(
        *df.columns
    )
    return top_per_group(
        in_one_wave(candidates.distinct()), [group_col], [sample_key], limit
    )
