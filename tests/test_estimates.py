"""Test that approximate distinct counts are within tolerance of the exact counts."""

from collections import Counter, defaultdict

import pytest

from arbordex.plans import estimates
from tests import awkward_tables, brute_force


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= 0.05 * count


@pytest.fixture(params=["awkward_dir", "larger_sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_node_counts(spark, folder):
    pmids_by_node = defaultdict(list)
    for row in brute_force.table(folder, "annotation_archive"):
        if row["pmid"] is not None and row["tree_number"] is not None:
            pmids_by_node[row["tree_number"]].append(row["pmid"])
    rows = estimates.approx_node_counts(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (n, len(ids)) for n, ids in pmids_by_node.items()
    )
    exact = {node: len(set(ids)) for node, ids in pmids_by_node.items()}
    assert_close({row.tree_number: row.approx_articles for row in rows}, exact)


def test_approx_node_counts_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    rows = [{"pmid": i % 150_000, "tree_number": "A11"} for i in range(200_000)]
    folder = awkward_tables.write(tmp_path, {"annotation_archive": rows})
    (row,) = estimates.approx_node_counts(spark, folder).collect()
    assert row.approx_articles == pytest.approx(150_000, rel=0.05)


def test_approx_subtree_unions(spark, folder):
    edition = brute_force.Edition.read(folder, "vocabulary")
    article_nodes = [
        edition.nodes_of(uis)
        for uis in brute_force.article_descriptors(folder).values()
    ]
    searches = brute_force.table(folder, "subject_searches")
    search_nodes = {
        row["search_id"]: set(row["any_of"] or []) - {None} for row in searches
    }
    search_nodes = {key: nodes for key, nodes in search_nodes.items() if nodes}
    exact = {
        key: sum(bool(nodes & node_set) for node_set in article_nodes)
        for key, nodes in search_nodes.items()
    }
    rows = estimates.approx_subtree_unions(spark, folder).collect()
    assert all(row.nodes == len(search_nodes[row.search_id]) for row in rows)
    assert_close({row.search_id: row.approx_articles for row in rows}, exact)
