"""Iterative algorithms on graphs whose vertices are descriptors.

Edges are (source, target) rows. The vocabulary size bounds the number of vertices and hence every
vertex's degree, regardless of the number of articles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from arbordex.operators.vocabulary import Vocabulary
from arbordex.session import task_count_for
from arbordex.storage.growing_table import TieredTable
from arbordex.storage.workspace import materialize, materialize_with_count

DAMPING = 0.85
ITERATIONS = 20

_ITERATIONS_PER_PLAN = 5


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, in a single pass over the edges."""
    forward = struct("source", "target")
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(inline(array(forward, reverse)), *other_cols)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all (source, target) pairs joined by a path, excluding self-loops. Handles cycles."""
    edges, n_frontier = materialize_with_count(
        edges.filter("source != target").distinct()
    )
    next_hops = edges.select(col("source").alias("via"), "target")
    closure, frontier = TieredTable(), edges
    closure.add(frontier, n_frontier)
    while n_frontier:
        extended = (
            frontier.withColumnRenamed("target", "via")
            .join(next_hops, "via")
            .filter("source != target")
            .select("source", "target")
        )
        frontier, n_frontier = materialize_with_count(extended.subtract(closure.read()))
        closure.add(frontier, n_frontier)
    return closure.read()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, component) for each vertex that is connected to a smaller one.

    A component is identified by its smallest vertex. This uses the alternating large-star,
    small-star algorithm of Kiveris et al. (2014), whose number of iterations is logarithmic in the
    chain length.
    """
    source, target = col("source"), col("target")
    min_neighbour = F.min(target).over(Window.partitionBy(source))
    links = edges.select(source, target)
    while True:
        large_star = (
            add_reverse_edges(links)
            .withColumn("hub", least(source, min_neighbour))
            .filter(target > source)
            .select(target.alias("source"), col("hub").alias("target"))
        )
        new_source = when(target == col("hub"), source).otherwise(target)
        small_star = large_star.withColumn("hub", min_neighbour).select(
            new_source.alias("source"), col("hub").alias("target")
        )
        links = materialize(small_star.distinct())
        if _is_star_forest(links):
            return links.toDF("vertex", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has no other neighbour."""
    neighbours = add_reverse_edges(edges).groupBy("source")
    summary = neighbours.agg(
        F.min("target").alias("smallest"), count("*").alias("degree")
    )
    return summary.filter(
        (col("smallest") < col("source")) & (col("degree") > 1)
    ).isEmpty()


def weighted_page_rank(
    edges: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank on a weighted undirected graph and return (vertex, neighbours, score).

    Each edge must be listed once, with a `weight`. Endpoints are mapped to integer ids and the
    edges are partitioned by target once, so each iteration transfers only one score per vertex.
    """
    edges = materialize(add_reverse_edges(edges))
    vertices = materialize(
        edges.groupBy(col("source").alias("vertex"))
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    sources = vertices.withColumnRenamed("vertex", "source")
    targets = vertices.select(
        col("vertex").alias("target"), col("id").alias("target_id")
    )
    transitions = (
        edges.join(vocabulary.lookup(sources), "source")
        .join(vocabulary.lookup(targets), "target")
        .select("id", "target_id", (col("weight") / col("strength")).alias("share"))
        .repartition(task_count_for(edges), "target_id")
        .persist()
    )
    uniform_score = 1 / max(vertices.count(), 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = vertices.select("id", lit(uniform_score).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(vocabulary.lookup(scores), "id").groupBy(
                "target_id"
            )
            scores = contributions.agg(next_score).toDF("id", "score")
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return vertices.join(scores, "id").select("vertex", "neighbours", "score")
