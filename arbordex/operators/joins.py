"""Skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from arbordex.session import broadcast_limit, task_count

ROW_OVERHEAD_BYTES = 48
SALT = "salt"

_SLOT_BYTES = 8
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SPLITS_PER_TASK = 4


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in Spark's row format."""
    if isinstance(dtype, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        data_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_size_bytes(item, dtype.elementType),
        )
    else:
        data_bytes = lit(0)
    return coalesce(data_bytes, lit(0)) + _SLOT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit.

    This triggers a full scan, so materialize expensive DataFrames first.
    """
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return total_bytes <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot join key. All other keys use a single bucket."""

    keys: Sequence[str]
    pieces_by_key_hash: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys that would overload a task.

        Sampling affects only the partitioning, never the join result. A hot key has more than one
        bucket's share of the rows, so there are fewer hot keys than buckets.
        """
        total_buckets = _SPLITS_PER_TASK * task_count(df.sparkSession)
        sample = df.select(xxhash64(*keys).alias("key_hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = sample.groupBy("key_hash").count()
        row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
        hot_keys = (
            counts.filter(col("count") >= _MIN_SAMPLED_ROWS)
            .select("key_hash", ceil(row_fraction * total_buckets).alias("pieces"))
            .filter(col("pieces") > 1)
        )
        return cls(keys, dict(hot_keys.collect()))

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT] if self.pieces_by_key_hash else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        The salt is a hash of the row, so it is deterministic across task retries. Exact duplicates
        therefore get the same salt; aggregate them first if there may be many.
        """
        if not self.pieces_by_key_hash:
            return df
        return df.withColumn(SALT, pmod(F.hash(*df.columns), self._pieces()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt bucket."""
        if not self.pieces_by_key_hash:
            return lookup
        return lookup.withColumn(SALT, explode(sequence(lit(0), self._pieces() - 1)))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti shuffle join with the hot keys salted."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(SALT)
        )

    def _pieces(self) -> Column:
        key_hash = xxhash64(*self.keys)
        hashes, bucket_counts = map(list, zip(*self.pieces_by_key_hash.items()))
        bucket_count_by_hash = map_from_arrays(lit(hashes), lit(bucket_counts))
        return when(key_hash.isin(hashes), bucket_count_by_hash[key_hash]).otherwise(1)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join (inner, left, semi or anti) with a lookup table that may grow with the data.

    The lookup table is broadcast if it fits the broadcast limit. Otherwise both sides are shuffled,
    with the hot keys of `df` salted.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return Salting.measure(df, keys).join(df, lookup, how)
