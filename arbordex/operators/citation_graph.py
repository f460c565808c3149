"""Joins and graph traversals over citation links, an unbounded table of (pmid, ref_pmid) rows.

The links can be heavily skewed, as one article may be the source or target of a large share of
them. Incoming values are pre-aggregated before each shuffle, and joins on hot keys are salted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by

from arbordex.operators.joins import Salting, fits_broadcast, join_lookup
from arbordex.operators.subject_graph import DAMPING, ITERATIONS
from arbordex.session import task_count_for
from arbordex.storage.growing_table import TieredTable
from arbordex.storage.workspace import materialize, materialize_with_count

_SMALL_FRONTIER_THRESHOLD = 1000
_SMALL_FRONTIER_STRIDE = 4


def get_citing_links(links: DataFrame) -> DataFrame:
    """Return the distinct links of type "Cites", excluding self-citations."""
    cites_another = (col("ref_type") == "Cites") & (col("pmid") != col("ref_pmid"))
    return links.filter(cites_another).select("pmid", "ref_pmid").distinct()


def join_link_endpoints(
    links: DataFrame, articles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `articles` to both endpoints of each link, prefixing cited-side columns with `ref_`."""
    cited = articles.toDF(*(f"ref_{name}" for name in articles.columns))
    if fits_broadcast(articles):
        citing = links.join(broadcast(articles), "pmid", how)
        return citing.join(broadcast(cited), "ref_pmid", how)
    links = materialize(links)
    citing = Salting.measure(links, ["pmid"]).join(links, articles, how)
    return Salting.measure(links, ["ref_pmid"]).join(citing, cited, how)


@contextmanager
def _outgoing_link_joiner(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins articles to their outgoing links, shuffling the links only once.

    The hint forces a sort-merge join. Without it, Spark would broadcast the articles whenever
    their files are small, sending them through the driver on every iteration.
    """
    salting = Salting.measure(links, ["pmid"])
    outgoing = salting.scatter(links).repartition(
        task_count_for(links), *salting.join_keys
    )
    outgoing = outgoing.sortWithinPartitions(*salting.join_keys).persist()
    try:
        hinted = outgoing.hint("merge")
        yield lambda articles: hinted.join(
            salting.replicate(articles), salting.join_keys
        )
    finally:
        outgoing.unpersist()


def shortest_paths(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Return (pmid, hops, start_pmid) for every article reachable from the pmids in `starts`.

    start_pmid is the nearest start, with ties broken by smallest pmid. This is a breadth-first
    search that expands only the current frontier. While the frontier is small, as along a chain,
    each iteration advances several hops.
    """
    initial = starts.select(
        "pmid", lit(0).alias("hops"), col("pmid").alias("start_pmid")
    )
    visited, distance = TieredTable(), 0
    frontier, n_frontier = materialize_with_count(initial)
    visited.add(frontier, n_frontier)
    with _outgoing_link_joiner(links) as join_links:
        while n_frontier:
            levels = []
            for _ in range(
                _SMALL_FRONTIER_STRIDE if n_frontier <= _SMALL_FRONTIER_THRESHOLD else 1
            ):
                distance += 1
                frontier = (
                    join_links(frontier)
                    .groupBy(col("ref_pmid").alias("pmid"))
                    .agg(
                        lit(distance).alias("hops"),
                        F.min("start_pmid").alias("start_pmid"),
                    )
                )
                levels.append(frontier)
            unvisited = (
                reduce(DataFrame.unionByName, levels)
                .groupBy("pmid")
                .agg(F.min("hops"), min_by("start_pmid", "hops"))
                .toDF(*initial.columns)
                .join(visited.read().hint("merge"), "pmid", "left_anti")
            )
            discovered, n_frontier = materialize_with_count(
                unvisited, col("hops") == distance
            )
            visited.add(discovered, n_frontier * len(levels))
            frontier = discovered.filter(col("hops") == distance)
    return visited.read()


def personalized_page_rank(
    links: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return (pmid, score) for articles reached by a random walk with restart at `seeds`.

    The result equals `iterations` rounds of power iteration in which any score that is not
    propagated returns to the seeds. It is computed as a weighted sum of per-hop scores, where hop k
    is the seed score propagated over exactly k links. Hops get sparser as they reach older articles
    and need no join with the full article table, so later ones cost far less than a power iteration.
    """
    degrees = materialize(links.groupBy("pmid").agg(count("*").alias("degree")))
    hops = [seeds.select("pmid", lit(1 / max(seeds.count(), 1)).alias("score"))]
    masses = [1.0]
    with _outgoing_link_joiner(
        materialize(join_lookup(links, degrees, ["pmid"]))
    ) as join_links:
        while len(hops) <= iterations and masses[-1] > 0:
            propagated = (damping * F.sum(col("score") / col("degree"))).alias("score")
            hop = (
                join_links(hops[-1])
                .groupBy(col("ref_pmid").alias("pmid"))
                .agg(propagated)
            )
            hops.append(materialize(hop))
            masses.append(hops[-1].agg(F.sum("score")).first()[0] or 0.0)
    weighted = (
        hop.withColumn("score", col("score") * weight)
        for hop, weight in zip(hops, _compute_hop_weights(masses, iterations))
    )
    contributions = reduce(DataFrame.unionByName, weighted)
    return contributions.groupBy("pmid").agg(F.sum("score").alias("score"))


def _compute_hop_weights(masses: list[float], iterations: int) -> list[float]:
    """Compute the weight of each hop in the final PageRank score.

    Each iteration shifts the weights by one hop and gives the seeds the remaining probability
    mass, so that the scores sum to 1.
    """
    weights = [1.0]
    for _ in range(iterations):
        propagated = sum(weight * mass for weight, mass in zip(weights, masses[1:]))
        weights.insert(0, 1 - propagated)
    return weights
