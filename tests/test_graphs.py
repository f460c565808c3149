"""Test graph algorithms on topologies missing from the sample data: long chains, cycles and hubs."""

import itertools
import random
from collections import Counter

import pytest

from arbordex.operators.citation_graph import personalized_page_rank, shortest_paths
from arbordex.operators.cycles import find_cyclic_links
from arbordex.operators.subject_graph import connected_components, transitive_closure
from arbordex.storage import workspace
from tests.helpers import collect_multiset, collect_dict, physical_plan

EDGES_SCHEMA = "source int, target int"
LINKS_SCHEMA = "pmid bigint, ref_pmid bigint"

# Article 0 cites 6,000 others. Half of those cite article -1, which cites article 0.
HUB_LINKS = (
    [(0, n) for n in range(1, 6001)] + [(n, -1) for n in range(2, 6001, 2)] + [(-1, 0)]
)


def articles(spark, *pmids):
    return spark.createDataFrame([(pmid,) for pmid in pmids], "pmid bigint")


def test_connected_components_of_long_shuffled_chains(spark):
    vertices = random.Random(0).sample(range(1000), 600)
    chains = [vertices[:500], vertices[500:598], vertices[598:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    components = connected_components(
        spark.createDataFrame(edges * 2 + [(2000, 2000)], EDGES_SCHEMA)
    )
    expected = {v: min(chain) for chain in chains for v in chain if v != min(chain)}
    assert collect_dict(components, "vertex", "component") == expected


def test_transitive_closure_of_cycle_with_tail(spark):
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 1), (4, 5), (5, 5), (4, 5)], EDGES_SCHEMA
    )
    expected = Counter((a, b) for a in range(1, 5) for b in range(1, 6) if a != b)
    assert collect_multiset(transitive_closure(edges)) == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_shortest_paths_through_hubs(spark):
    paths = shortest_paths(
        spark.createDataFrame(HUB_LINKS, LINKS_SCHEMA), articles(spark, 1, 4, 6)
    )
    expected = {n: (3, 4) for n in range(1, 6001)} | {-1: (1, 4), 0: (2, 4)}
    expected |= {start: (0, start) for start in (1, 4, 6)}
    assert collect_multiset(paths) == Counter(
        (pmid, *path) for pmid, path in expected.items()
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_page_rank_with_hubs_matches_power_iteration(spark):
    seeds = [0, 1, 2]
    out_degrees = Counter(source for source, _ in HUB_LINKS)
    scores = Counter(dict.fromkeys(seeds, 1 / 3))
    for _ in range(5):
        dangling_mass = sum(
            score for pmid, score in scores.items() if pmid not in out_degrees
        )
        next_scores = Counter(dict.fromkeys(seeds, (0.15 + 0.85 * dangling_mass) / 3))
        for source, target in HUB_LINKS:
            next_scores[target] += 0.85 * scores[source] / out_degrees[source]
        scores = next_scores
    links = spark.createDataFrame(HUB_LINKS, LINKS_SCHEMA)
    ranked = personalized_page_rank(links, articles(spark, *seeds), iterations=5)
    assert collect_dict(ranked, "pmid", "score") == pytest.approx(
        dict(scores), rel=1e-9
    )


@pytest.mark.parametrize("walk", [personalized_page_rank, shortest_paths])
def test_graph_iterations_do_not_broadcast(spark, monkeypatch, walk):
    plans, original_write = [], workspace._written

    def write_spy(df, path):
        df.collect()
        plans.append(physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_written", write_spy)
    links = spark.createDataFrame([(n, n + 1) for n in range(5)], LINKS_SCHEMA)
    assert walk(links, articles(spark, 0)).count() == 6
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(iteration_plans) >= 2
    assert not any("Broadcast" in plan for plan in iteration_plans)


def test_shortest_paths_traverses_long_chain_with_bounded_plan_size(spark):
    links = [(n, n + 1) for n in range(70)] + [(30, 2), (100, 3), (99, 3)]
    paths = shortest_paths(
        spark.createDataFrame(links, LINKS_SCHEMA), articles(spark, 0, 99, 100)
    )
    expected = {n: (n, 0) for n in range(3)} | {n: (n - 2, 99) for n in range(3, 71)}
    expected |= {99: (0, 99), 100: (0, 100)}
    assert collect_multiset(paths) == Counter(
        (pmid, *path) for pmid, path in expected.items()
    )
    assert physical_plan(paths).count("FileScan") <= 6


def test_finds_cyclic_links_in_long_and_chained_cycles(spark):
    long_cycle = [(n, (n + 1) % 40) for n in range(40)] + [(5, 20)]
    short_cycles = [
        (n + a, n + b) for n in range(1000, 1006, 2) for a, b in [(0, 1), (1, 0)]
    ]
    bridges = [(7, 500), (500, 1000)] + [(n, n + 1) for n in range(1001, 1006, 2)]
    tails = [
        *itertools.pairwise([*range(600, 604), 3]),
        *itertools.pairwise([9, *range(700, 704)]),
    ]
    actual = find_cyclic_links(
        spark.createDataFrame(long_cycle + short_cycles + bridges + tails, LINKS_SCHEMA)
    )
    assert collect_multiset(actual) == Counter(long_cycle + short_cycles)
