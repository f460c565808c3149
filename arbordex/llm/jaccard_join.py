"""Exact Jaccard similarity self-join over the word shingle sets of documents.

1. Identical shingle sets are deduplicated, with the smallest doc_id as their set_id.
2. Prefix filtering: two similar sets must share one of their rarest shingles. The posting lists of
   those shingles are grouped into *cells*, so every matching pair falls within a cell.
3. Cells are split into *tiles* of bounded size, and each tile is indexed and searched by DivideSkip.

Connected components need only a fraction of the matching pairs. Their search skips records already
connected to the query, and only sets outside a cell's largest component are compared across tiles.
A million near-duplicates therefore cost about a million searches, not an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from arbordex.llm.components import connected_components, relabel
from arbordex.llm.divide_skip import InvertedIndex
from arbordex.llm.shingle_sets import BLOCK_BYTES, build_shingle_sets
from arbordex.operators.joins import Salting, join_lookup
from arbordex.session import task_count_for
from arbordex.storage.workspace import materialize

_SHINGLES_PER_SET = 1024
_LINKS_SCHEMA = "left_id bigint, right_id bigint, overlap bigint, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity self-join of `documents` (doc_id, text).

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII
    letters lowercased. A shorter document is a single shingle. Two documents match if their
    intersection is at least `min_percent` percent of their union (inclusive). Texts are never
    truncated. A null text or one without words has an empty set and matches nothing. Rows that share
    a doc_id are treated as one document with the matches of all their texts, and rows with a null
    doc_id are dropped. Empty input produces empty results.

    Text is shingled in blocks of `block_bytes`, and a tile holds about `tile_sets` sets of typical
    size. Both settings bound task memory and do not affect the results.
    """

    documents: DataFrame
    shingle_words: int = 5
    min_percent: int = 80
    block_bytes: int = BLOCK_BYTES
    tile_sets: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity lies above 0 and up to 100"
            )

    def memberships(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and set_id (the smallest doc_id with the same set)."""
        duplicate_sets = self._sets.filter(col("copies") > 1).select("digest", "set_id")
        rows = self._rows.select("doc_id", "n_shingles", "digest")
        return join_lookup(rows, duplicate_sets, ["digest"], "left").select(
            "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: left_id < right_id, overlap and similarity."""
        members = self._cells.withColumn("query_shards", col("shards"))
        tiles = self._tiles(_replicate_to_tiles(members, is_query=lit(True)))
        min_percent = self.min_percent
        return tiles.applyInArrow(
            lambda tile: _Tile(tile, min_percent).links(), _LINKS_SCHEMA
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (the smallest connected doc_id)."""
        # Hash each set of a large cell to two shards so that components merge across shards.
        tile_ids = array_distinct(
            array(_shard_id("shards", seed=0), _shard_id("shards", seed=1))
        )
        assignments = self._cells.withColumn("tile", explode(tile_ids))
        labels = connected_components(
            self._connect(assignments).union(self._shared_ids()), self._tasks
        )

        unresolved = self._undecided(labels)
        if not unresolved.isEmpty():
            is_outside_main = col("label") != col("main_label")
            extra_edges = materialize(
                self._connect(_replicate_to_tiles(unresolved, is_query=is_outside_main))
            )
            if not extra_edges.isEmpty():
                labels = connected_components(labels.union(extra_edges), self._tasks)
        return relabel(self.memberships(), "set_id", labels).withColumnRenamed(
            "set_id", "component_id"
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            build_shingle_sets(
                self.documents, self.shingle_words, self.min_percent, self.block_bytes
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct sets that have duplicates or enough shared shingles to match another set."""
        shared_shingles = when(F.size("shared") > 0, col("shared"))
        return materialize(
            self._rows.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                F.max("n_shingles").alias("size"),
                first(shared_shingles, ignorenulls=True).alias("shared"),
            )
            .filter((col("copies") > 1) | col("shared").isNotNull())
        )

    @cached_property
    def _tasks(self) -> int:
        """The partition count for narrow tables holding a few ids per set."""
        return task_count_for(self._sets)

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self._tasks))

    @cached_property
    def _cells(self) -> DataFrame:
        """The members (cell, set_id, label, shards) of cells with two or more sets.

        Labels are initialized to set_id. From their first common shingle onward, two matching sets
        each have at least as many shingles as their overlap. That shingle is thus early enough in
        the smaller set to make it a *head* of the posting list, and early enough in the larger set
        to pass the positional filter against the smallest head. Posting lists with the same first
        head are merged into one cell, because near-duplicates co-occur in many lists.
        """
        size = col("size")
        remaining = col("remaining")
        min_overlap = ceil(size * self.min_percent / 100).cast("int")
        prefix = F.slice("shared", 1, F.size("shared") - min_overlap + 1)
        prefixes = (
            self._sets.filter(col("shared").isNotNull())
            .select(
                "set_id", "size", F.size("shared").alias("n_shared"), posexplode(prefix)
            )
            .select("set_id", "size", col("n_shared") - col("pos"), "col")
            .toDF("set_id", "size", "remaining", "shingle")
        )

        def can_match(other_size: Column) -> Column:
            return remaining * (100 + self.min_percent) >= self.min_percent * (
                size + other_size
            )

        heads = (
            prefixes.filter(can_match(size))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("cell"), F.min("size").alias("smallest"))
        )
        members = self._store(
            Salting.measure(prefixes, ["shingle"])
            .join(prefixes, heads)
            .filter((size >= col("smallest")) & can_match(col("smallest")))
            .select("cell", "set_id", "size")
            .distinct()
        )
        # A tile holds two shards. Large sets are weighted by size, capped at half a shard.
        sets_per_shard = max(self.tile_sets / 2, 2)
        weight = least(ceil(size / _SHINGLES_PER_SET), lit(sets_per_shard / 2))
        cells = self._store(
            members.groupBy("cell")
            .agg(
                count("*").alias("sets"),
                ceil(F.sum(weight) / sets_per_shard).alias("shards"),
            )
            .filter(col("sets") > 1)
            .drop("sets")
        )
        labelled = members.select("cell", "set_id", col("set_id").alias("label"))
        return join_lookup(labelled, cells, ["cell"])

    def _shared_ids(self) -> DataFrame:
        """Return edges that connect the sets of rows with the same doc_id."""
        duplicates = self._rows.groupBy("doc_id").count().filter(col("count") > 1)
        duplicate_ids = materialize(
            duplicates.select("doc_id").coalesce(task_count_for(self._rows))
        )
        rows = join_lookup(self.memberships(), duplicate_ids, ["doc_id"], "left_semi")
        return rows.select("doc_id", "set_id")

    def _undecided(self, labels: DataFrame) -> DataFrame:
        """Return the members of multi-tile cells that still contain more than one component."""
        sharded_members = self._store(
            relabel(self._cells.filter(col("shards") > 1), "label", labels)
        )
        query_fraction = 1 - F.max("count") / F.sum("count")
        cells = self._store(
            sharded_members.groupBy("cell", "shards", "label")
            .count()
            .groupBy("cell")
            .agg(
                F.max(struct("count", "label"))["label"].alias("main_label"),
                ceil(F.max("shards") * query_fraction).alias("query_shards"),
            )
            .filter(col("query_shards") > 0)
        )
        return join_lookup(sharded_members, cells, ["cell"])

    def _connect(self, assignments: DataFrame) -> DataFrame:
        min_percent = self.min_percent
        return self._tiles(assignments).applyInArrow(
            lambda tile: _Tile(tile, min_percent).merged_labels(),
            "label bigint, smallest bigint",
        )

    def _tiles(self, assignments: DataFrame) -> GroupedData:
        """Join the sets and their shingles to the tile assignments, and group by tile."""
        assignments = self._store(assignments.select("set_id", "label", "cell", "tile"))
        sets = self._sets.filter(col("shared").isNotNull()).select(
            "set_id", "size", "shared"
        )
        return join_lookup(sets, assignments, ["set_id"]).groupBy("cell", "tile")


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each connected component.

    If several rows have that id, the one whose text sorts first is kept. Documents without words
    are all kept, and rows with a null doc_id are dropped. `options` are passed to `JaccardJoin`.
    """
    components = JaccardJoin(documents, **options).components()
    canonical_ids = materialize(
        components.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    first_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    return (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _shard_id(count_column: str, seed: int) -> Column:
    return pmod(xxhash64("cell", "set_id", lit(seed)), col(count_column))


def _replicate_to_tiles(members: DataFrame, is_query: Column) -> DataFrame:
    """Replicate members so that each cell has one tile per (query shard, member shard) pair."""
    n_shards = col("shards")
    n_query_shards = col("query_shards")
    row_start = _shard_id("query_shards", seed=0) * n_shards
    member_tiles = sequence(
        _shard_id("shards", seed=0), n_shards * n_query_shards - 1, n_shards
    )
    query_tiles = sequence(row_start, row_start + n_shards - 1)
    tile_ids = when(is_query, array_union(member_tiles, query_tiles)).otherwise(
        member_tiles
    )
    return members.withColumn("tile", explode(tile_ids))


class _TileComponents:
    """Union-find over the records of a tile, initialized from their labels."""

    def __init__(self, labels: np.ndarray):
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self._labels = labels.tolist()
        self._parents = first_indices[inverse].tolist()
        self._run_ends = list(range(1, len(labels) + 1))

    def root(self, record: int) -> int:
        """Return the root of the record's component, which has its smallest label."""
        parents = self._parents
        while parents[record] != record:
            parents[record] = parents[parents[record]]
            record = parents[record]
        return record

    def connect(self, left: int, right: int) -> None:
        parent, child = sorted(
            (self.root(left), self.root(right)), key=self._labels.__getitem__
        )
        self._parents[child] = parent

    def next_unconnected(self, query: int, record: int) -> int:
        """Advance past records connected to `query`, caching the skipped range for later calls."""
        start, query_root = record, self.root(query)
        while record < query and self.root(record) == query_root:
            record = self._run_ends[start] = self._run_ends[record]
        return record


class _Tile:
    """The sets of one tile as inverted index records, sorted by ascending size."""

    def __init__(self, sets: pa.Table, min_percent: int):
        self._sets = sets.sort_by([("size", "ascending"), ("set_id", "ascending")])
        self._min_percent = min_percent

    def links(self) -> pa.Table:
        """Return all matching pairs within the tile."""
        matches = np.array(
            list(self._search(lambda query, record: record)), np.int64
        ).reshape(-1, 4)
        id_pairs = np.sort(self._sets["set_id"].to_numpy()[matches[:, :2]], axis=1)
        columns = {
            "left_id": id_pairs[:, 0],
            "right_id": id_pairs[:, 1],
            "overlap": matches[:, 2],
            "similarity": matches[:, 2] / matches[:, 3],
        }
        return pa.table(columns).filter(id_pairs[:, 0] < id_pairs[:, 1])

    def merged_labels(self) -> pa.Table:
        """Map each label to the smallest label in its component, omitting unchanged labels."""
        labels = self._sets["label"].to_numpy()
        components = _TileComponents(labels)
        for query, record, *_ in self._search(components.next_unconnected):
            components.connect(query, record)
        unique_labels, first_indices = np.unique(labels, return_index=True)
        root_labels = labels[
            [components.root(record) for record in first_indices.tolist()]
        ]
        is_changed = root_labels < unique_labels
        return pa.table(
            {"label": unique_labels[is_changed], "smallest": root_labels[is_changed]}
        )

    def _search(self, next_candidate) -> Iterator[tuple[int, int, int, int]]:
        """Yield (query, record, intersection, union) for each match with an earlier candidate."""
        min_percent = self._min_percent
        shared_shingles = self._sets["shared"].combine_chunks()
        index = InvertedIndex(
            shared_shingles.flatten().to_numpy(), shared_shingles.offsets.to_numpy()
        )
        size_array = self._sets["size"].to_numpy()
        first_eligible = np.searchsorted(
            100 * size_array, min_percent * size_array
        ).tolist()
        sizes = size_array.tolist()

        def seek_candidate(query: int, record: int) -> int:
            return next_candidate(query, max(record, first_eligible[query]))

        for query, size in enumerate(sizes):
            first_candidate = seek_candidate(query, 0)
            if first_candidate >= query:
                continue
            min_overlap = -(
                -min_percent * (size + sizes[first_candidate]) // (100 + min_percent)
            )
            for record, overlap in index.search(
                query, min_overlap, partial(seek_candidate, query)
            ):
                union = size + sizes[record] - overlap
                if 100 * overlap >= min_percent * union:
                    yield query, record, overlap, union
