"""Cycle detection for citation graphs of any size and depth.

Each article gets a pseudo-random rank, and label propagation finds the minimum rank that it can
reach and the minimum rank that can reach it. All articles on a cycle share both labels, so a link
whose endpoints have different labels is acyclic. If the endpoints match and the two labels are also
equal, the link is in the strongly connected component of the article with that rank. The remaining
links are processed again with new ranks, and each round resolves a constant fraction of them.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, posexplode, when, xxhash64

from arbordex.operators.citation_graph import join_link_endpoints
from arbordex.operators.joins import join_lookup
from arbordex.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_step,
)

# Keep trimming while each iteration removes at least this fraction of the links.
_MIN_TRIM_FRACTION = 0.2


def find_cyclic_links(links: DataFrame) -> DataFrame:
    """Return the (pmid, ref_pmid) links that lie on a cycle. The input links must be distinct."""
    spark = links.sparkSession
    cyclic_dfs = [links.select("pmid", "ref_pmid").limit(0)]
    for seed in count():
        links, n_links = _trim_sources_and_sinks(links.select("pmid", "ref_pmid"))
        if n_links == 0:
            return reduce(DataFrame.unionByName, cyclic_dfs)
        min_ranks = materialize_step(spark, lambda: _propagate_min_ranks(links, seed))
        labels_match = (col("reached") == col("ref_reached")) & (
            col("reaching") == col("ref_reaching")
        )
        is_resolved = (col("reached") == col("reaching")).alias("is_settled")
        joined = join_link_endpoints(links, min_ranks).filter(labels_match)
        candidates = materialize(joined.select("pmid", "ref_pmid", is_resolved))
        cyclic_dfs.append(candidates.filter("is_settled").drop("is_settled"))
        links = candidates.filter(~col("is_settled"))


def _trim_sources_and_sinks(links: DataFrame) -> tuple[DataFrame, int]:
    """Drop the links of source and sink vertices, and return the rest with their count.

    This is cheap and eliminates most links.
    """
    links, n_links = materialize_with_count(links)
    while n_links:
        endpoints = links.select(
            posexplode(array("pmid", "ref_pmid")).alias("role", "pmid")
        )
        roles = endpoints.groupBy("pmid").agg(
            (F.min("role") < F.max("role")).alias("has_both")
        )
        internal = materialize(roles.filter("has_both").select("pmid"))
        n_before, (links, n_links) = n_links, materialize_with_count(
            join_link_endpoints(links, internal)
        )
        if n_before - n_links < _MIN_TRIM_FRACTION * n_before:
            break
    return links, n_links


def _propagate_min_ranks(links: DataFrame, seed: int) -> DataFrame:
    """Return, per pmid, the minimum rank of articles `reached` from it and of those `reaching` it.

    Each article reads the labels of its neighbours and of the minimum-rank article found so far
    (pointer jumping), so the number of iterations is logarithmic in the chain length. Ranks are a
    one-to-one hash of the ids.
    """
    citing_rank, cited_rank = (
        xxhash64(lit(seed), column) for column in ("pmid", "ref_pmid")
    )
    columns = "is_forward", "pmid", "rank", "asked"
    forward = links.select(lit(True), "pmid", citing_rank, cited_rank).toDF(*columns)
    edges = forward.union(links.select(lit(False), "ref_pmid", cited_rank, citing_rank))
    vertex_keys = columns[:3]
    min_rank = least("rank", F.min("asked")).alias("best")
    state, n_updated = materialize_with_count(edges.groupBy(*vertex_keys).agg(min_rank))
    while n_updated:
        pointers = state.select(
            *vertex_keys, col("best").alias("asked"), col("best").alias("before")
        )
        all_edges = edges.unionByName(pointers, allowMissingColumns=True)
        labels = state.select("is_forward", col("rank").alias("asked"), "best")
        state, n_updated = materialize_with_count(
            join_lookup(all_edges, labels, ["is_forward", "asked"], "left")
            .groupBy(*vertex_keys)
            .agg(
                F.min(least("asked", "best")).alias("best"),
                F.min("before").alias("before"),
            ),
            col("best") < col("before"),
        )
    # An article with links in only one direction gets a null label, which never compares equal.
    return state.groupBy("pmid").agg(
        F.max(when(col("is_forward"), col("best"))).alias("reached"),
        F.max(when(~col("is_forward"), col("best"))).alias("reaching"),
    )
