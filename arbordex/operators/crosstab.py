"""Cross-tabulation of two code arrays without exploding each row into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arbordex.operators.pairs import explode_pairs_between

# At this limit, each task's matrix takes 8 MB per measure.
MAX_MATRIX_CODES = 1024

_ROWS_PER_PRODUCT = 2000


def crosstab(
    rows: DataFrame, left_col: str, right_col: str, n_codes: int, /, **measures: Column
) -> DataFrame:
    """Sum each positive measure, as a double, per code_a in `left_col` and code_b in `right_col`.

    Each array must hold distinct ints in [0, n_codes). Up to MAX_MATRIX_CODES, each task computes
    partial sums as a product of two indicator matrices in NumPy, which is far faster than exploding
    and aggregating the pairs in Spark. Above that limit, this falls back to exploding the pairs.
    """
    names = list(measures)
    values = (value.cast("double").alias(name) for name, value in measures.items())
    rows = rows.select(
        col(left_col).alias("code_a"), col(right_col).alias("code_b"), *values
    )

    def to_multi_hot(lists: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(lists), n_codes))
        row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        matrix[row_indices, lists.flatten().to_numpy()] = 1
        return matrix

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), n_codes, n_codes))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
                chunk = batch.slice(start, _ROWS_PER_PRODUCT)
                left = to_multi_hot(chunk["code_a"])
                right = to_multi_hot(chunk["code_b"])
                for total, name in zip(sums, names, strict=True):
                    total += (left.T * chunk[name].to_numpy()) @ right
        code_a, code_b = np.array(np.nonzero(sums.any(axis=0)), np.int32)
        columns = [code_a, code_b, *sums[:, code_a, code_b]]
        yield pa.record_batch(columns, names=["code_a", "code_b", *names])

    if n_codes <= MAX_MATRIX_CODES:
        schema = ", ".join(
            ["code_a int", "code_b int", *(f"{name} double" for name in names)]
        )
        cells = rows.mapInArrow(aggregate_partition, schema)
    else:
        cells = explode_pairs_between(rows, "code_a", "code_b")
    return cells.groupBy("code_a", "code_b").agg(
        *(F.sum(name).alias(name) for name in names)
    )
