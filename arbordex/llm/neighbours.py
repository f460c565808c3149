"""Approximate nearest neighbours by cosine similarity, using multi-index hashing of binary codes.

The index is a table of all vectors and their codes, hash-partitioned into shards by id so that
duplicate vectors spread evenly. Each query block is replicated to every shard. Within a shard, hash
tables retrieve all codes within a Hamming radius, and those candidates are ranked by exact cosine
similarity. The per-shard results are then merged into a global top k.

The radius adapts to each query: it is the distance to the k-th nearest code plus a margin, which is
calibrated against brute-force search on a shard-sized sample.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    greatest,
    lit,
    mode,
    pmod,
    sequence,
    size,
    zeroifnull,
)

from arbordex.llm.batches import flatten_binary_column, matrix_to_binary_column
from arbordex.llm.binary_codes import CodeModel, MultiIndex
from arbordex.llm.sampling import bounded_sample
from arbordex.operators.ranking import top_per_group
from arbordex.session import task_count_for
from arbordex.storage.workspace import materialize

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_QUERIES_PER_BLOCK = 32


@dataclass(frozen=True)
class HammingIndex:
    """A `table` (vec_id, vector, code) of all valid vectors, and the model that encodes them.

    A vector is excluded, as both candidate and query, if it or its id is null, if it is zero, if it
    has a null or non-finite component, or if its dimension is not the most common one in the indexed
    table. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """

    table: DataFrame
    model: CodeModel
    k: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.99,
        bits: int = 128,
        shard_rows: int = 16_384,
    ) -> "HammingIndex":
        """Build an index over `vectors` (vec_id, embedding) for `k`-nearest-neighbour search.

        The rotation and the margin for `recall` are fitted on a sample of `shard_rows` vectors.
        """
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        dimensions = (
            valid_vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
        )
        valid_vectors = valid_vectors.filter(size("vector") == dimensions)
        sample = _to_scaled_matrix(
            bounded_sample(valid_vectors, shard_rows).toArrow()["vector"], dimensions
        )
        model = CodeModel.fit(
            _normalize_rows(sample) if len(sample) else np.ones((1, 1)), bits, k, recall
        )
        return cls(
            materialize(_deduplicate_and_encode(valid_vectors, model)),
            model,
            k,
            shard_rows,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the k nearest neighbours of each row of `queries` (vec_id, embedding).

        Returns query_id, rank (1-based), vec_id and score (cosine similarity). A query never matches
        its own id, and gets all other vectors if there are fewer than k. Ties are broken by smallest
        vec_id. The result is empty if the index or `queries` is empty.
        """
        queries = materialize(
            _deduplicate_and_encode(_filter_valid_vectors(queries), self.model)
        )
        n_queries = queries.count()
        n_shards = self.table.count() // self.shard_rows + 1
        cores_per_shard = (
            queries.sparkSession.sparkContext.defaultParallelism // n_shards
        )
        n_blocks = max(
            n_queries // self.shard_rows + 1,
            min(cores_per_shard, n_queries // _MIN_QUERIES_PER_BLOCK),
        )

        def group_by_tile(
            df: DataFrame,
            bucket_column: str,
            n_buckets: int,
            replica_column: str,
            n_replicas: int,
        ):
            bucketed = df.withColumn(
                bucket_column, pmod(F.hash("vec_id"), lit(n_buckets))
            )
            replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
            return bucketed.withColumn(replica_column, replica_ids).groupBy(
                "shard", "block"
            )

        model, k = self.model, self.k
        matches = (
            group_by_tile(self.table, "shard", n_shards, "block", n_blocks)
            .cogroup(group_by_tile(queries, "block", n_blocks, "shard", n_shards))
            .applyInArrow(
                lambda shard, query_block: _search_shard(shard, query_block, model, k),
                _MATCHES_SCHEMA,
            )
        )
        top_matches = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        ranked = top_matches.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )
        return ranked.orderBy("query_id", "rank")

    def recall(self, queries: DataFrame) -> float:
        """Return the recall of `search` on `queries`, or 1 if they have no true neighbours.

        The ground truth comes from a brute-force cosine search of every shard.
        """
        join_keys = ["query_id", "vec_id"]
        exhaustive_index = replace(
            self, model=replace(self.model, margin=self.model.projection.shape[1])
        )
        retrieved = self.search(queries).select(*join_keys, lit(1).alias("hit"))
        ground_truth = exhaustive_index.search(queries).join(
            retrieved, join_keys, "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", lambda component: component.isNull())
    is_finite_nonzero = (max_abs > 0) & (max_abs < float("inf"))
    return rows.filter(col("vec_id").isNotNull() & is_finite_nonzero & has_no_nulls)


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two so its norm cannot over- or underflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _deduplicate_and_encode(df: DataFrame, model: CodeModel) -> DataFrame:
    """Deduplicate by vec_id to prevent shard skew, and add each vector's binary code."""
    dimensions = len(model.mean)
    encode_udf = arrow_udf(
        lambda vectors: matrix_to_binary_column(
            model.encode(_normalize_rows(_to_scaled_matrix(vectors, dimensions)))
        ),
        "binary",
    )
    valid_vectors = df.filter(size("vector") == dimensions)
    deduplicated = valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated.coalesce(task_count_for(df)).withColumn(
        "code", encode_udf("vector")
    )


def _to_sorted_arrays(
    table: pa.Table, model: CodeModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, scaled vectors and codes as NumPy arrays sorted by id."""
    dimensions, bits = model.projection.shape
    table = table.sort_by("vec_id")
    codes = flatten_binary_column(table["code"], np.uint64)[0].reshape(-1, bits // 64)
    return (
        table["vec_id"].to_numpy(),
        _to_scaled_matrix(table["vector"], dimensions),
        codes,
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, model: CodeModel, k: int
) -> pa.Table:
    ids, matrix, codes = _to_sorted_arrays(shard, model)
    norms = np.linalg.norm(matrix, axis=1)
    index = MultiIndex(codes)
    indexed_ids = set(ids.tolist())
    query_ids, vec_ids, scores = [], [], []
    for query_id, query, code in zip(*_to_sorted_arrays(query_block, model)):
        candidates = index.near(code, k + (query_id in indexed_ids), model.margin)
        candidates = np.sort(candidates[ids[candidates] != query_id])
        # Unlike a matrix product, this rounds equal vectors identically regardless of row position.
        cosines = (matrix[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query)
        )
        top_indices = np.argsort(-cosines, kind="stable")[:k]
        query_ids += [query_id] * len(top_indices)
        vec_ids += ids[candidates[top_indices]].tolist()
        scores += cosines[top_indices].tolist()
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": pa.array(vec_ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
        }
    )
