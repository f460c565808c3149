"""A temporary table that an iterative job appends to on every iteration."""

from collections import defaultdict
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame

from arbordex.storage.workspace import materialize

_PARTS_PER_TIER = 4


class TieredTable:
    """A union of materialized parts that uses size-tiered compaction to keep the query plan small.

    Similarly sized parts are merged four at a time, so both the number of parts and the write
    amplification grow only logarithmically with table size.
    """

    def __init__(self):
        self._tiers: dict[int, list[tuple[DataFrame, int]]] = defaultdict(list)

    def add(self, part: DataFrame, num_rows: int) -> None:
        """Append a materialized part with approximately `num_rows` rows."""
        tier_no = num_rows.bit_length() // 2
        self._tiers[tier_no].append((part, num_rows))
        if len(self._tiers[tier_no]) == _PARTS_PER_TIER:
            parts, row_counts = zip(*self._tiers.pop(tier_no))
            merged = reduce(DataFrame.unionByName, parts).hint("rebalance")
            self.add(materialize(merged), sum(row_counts))

    def read(self) -> DataFrame:
        """Return the union of all parts. At least one part must have been added."""
        return reduce(
            DataFrame.unionByName, (part for part, _ in chain(*self._tiers.values()))
        )
