"""Stored tables keyed by pmid, where a batch reads and writes only the affected data.

Every file is sorted by pmid, and full writes are range-partitioned by it. Reads for specific
articles push down pmid range filters, so Parquet skips all other row groups and pages. A table is
compacted into one part once it has `max_parts`, which limits how many parts a read must open.
"""

import operator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, zeroifnull

from arbordex.operators.joins import Salting, fits_broadcast, join_lookup
from arbordex.storage.store import Commit, Store

MAX_PARTS = 32

_REVISIONS_SCHEMA = "revised_pmid bigint, revised_in int"
_MAX_RANGES = 32
_SLICES = 4096


@dataclass(frozen=True)
class ArticleBatch:
    """The articles in a batch. `rows` holds their pmids and is read often, so materialize it."""

    rows: DataFrame

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose pmid is in this batch."""
        predicates = (col("pmid").between(*bounds) for bounds in self.ranges)
        return self._join(
            df.filter(reduce(operator.or_, predicates, lit(False))), "left_semi"
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose pmid is not in this batch."""
        return self._join(df, "left_anti")

    @property
    def pmids(self) -> DataFrame:
        return self.rows.select("pmid")

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """Up to `_MAX_RANGES` inclusive ranges that cover all pmids and exclude the widest gaps."""
        min_pmid, max_pmid = self.rows.agg(F.min("pmid"), F.max("pmid")).first()
        if min_pmid is None:
            return []
        bucket = floor(col("pmid") / ((max_pmid - min_pmid) // _SLICES + 1))
        bucket_ranges = (
            self.rows.groupBy(bucket).agg(F.min("pmid"), F.max("pmid")).collect()
        )
        _, starts, ends = zip(*sorted(bucket_ranges))
        gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[
            : _MAX_RANGES - 1
        ]
        bounds = [min_pmid, *(bound for gap in sorted(gaps) for bound in gap), max_pmid]
        return list(zip(bounds[::2], bounds[1::2]))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fit_broadcast:
            return df.join(broadcast(self.pmids), "pmid", how).select(*df.columns)
        return (
            Salting.measure(df, ["pmid"]).join(df, self.pmids, how).select(*df.columns)
        )

    @cached_property
    def _fit_broadcast(self) -> bool:
        return fits_broadcast(self.pmids)


@dataclass(frozen=True)
class ArticleLog:
    """An append-only table keyed by pmid."""

    store: Store
    name: str
    schema: str
    max_parts: int = MAX_PARTS

    def append(self, commit: Commit, df: DataFrame) -> None:
        """Append `df`, compacting the table if it has reached `max_parts`."""
        if len(self.store.parts(self.name)) < self.max_parts:
            commit.append(self.name, df.sortWithinPartitions("pmid"))
        else:
            commit.replace(
                self.name, _repartition_by_pmid_range(self.read().unionByName(df))
            )

    def read(self, articles: ArticleBatch | None = None) -> DataFrame:
        """Read the table, optionally filtered to `articles`."""
        df = self.store.read(self.name, self.schema)
        return articles.keep(df) if articles and self.store.parts(self.name) else df


@dataclass(frozen=True)
class ArticleTable:
    """A merge-on-read table keyed by pmid, with any number of rows per article.

    An update replaces all rows of the affected articles, writing only the new rows and the pmids
    whose earlier rows are superseded. Disable `ranged` for a table that is only read in full to
    avoid shuffling all its rows.
    """

    store: Store
    name: str
    max_parts: int = MAX_PARTS
    ranged: bool = True

    def load(self, commit: Commit, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        output = df.withColumn("written_in", lit(commit.number))
        commit.replace(
            self.name, _repartition_by_pmid_range(output) if self.ranged else output
        )
        if self.store.parts(self._revisions):
            commit.replace(
                self._revisions,
                self.store.read(self._revisions, _REVISIONS_SCHEMA).limit(0),
            )

    def revise(self, commit: Commit, articles: ArticleBatch, df: DataFrame) -> None:
        """Replace all rows of `articles` with `df`, deleting those that have no rows in `df`."""
        num_parts = len(self.store.parts(self.name))
        if num_parts == 0:
            self.load(commit, df)
        elif num_parts >= self.max_parts:
            self.load(commit, articles.remove(self.read()).unionByName(df))
        else:
            commit_no = lit(commit.number)
            output = df.withColumn("written_in", commit_no)
            revisions = articles.pmids.select("pmid", commit_no).toDF(
                "revised_pmid", "revised_in"
            )
            commit.append(self.name, output.sortWithinPartitions("pmid"))
            commit.append(
                self._revisions, revisions.sortWithinPartitions("revised_pmid")
            )

    def read(self, articles: ArticleBatch | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `articles`."""
        df = self.store.read(self.name)
        columns = df.drop("written_in").columns
        df = articles.keep(df) if articles else df
        if not self.store.parts(self._revisions):
            return df.select(*columns)
        revisions = self.store.read(self._revisions, _REVISIONS_SCHEMA).toDF(
            "pmid", "revised_in"
        )
        revisions = articles.keep(revisions) if articles else revisions
        latest = revisions.groupBy("pmid").agg(F.max("revised_in").alias("revised_in"))
        is_current = col("written_in") >= zeroifnull("revised_in")
        return (
            join_lookup(df, latest, ["pmid"], "left")
            .filter(is_current)
            .select(*columns)
        )

    @property
    def _revisions(self) -> str:
        return f"{self.name}_revisions"


def _repartition_by_pmid_range(df: DataFrame) -> DataFrame:
    """Range-partition and sort by pmid. The row hash lets a skewed pmid span several partitions."""
    return df.repartitionByRange("pmid", F.hash(*df.columns)).sortWithinPartitions(
        "pmid"
    )
