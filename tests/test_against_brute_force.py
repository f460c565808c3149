"""Tests for the hierarchy digest, disruption scores and XML profile against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from arbordex.jobs.profile import profile_structure, xml_structure_profile_job
from arbordex.plans.digest import hierarchy_digest
from arbordex.plans.disruption import article_disruption
from tests import awkward_tables, brute_force
from tests.helpers import collect_multiset, make_citation


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_disruption_counts(folder):
    records = sorted(
        brute_force.table(folder, "citations"), key=lambda row: row["pmid_version"]
    )
    years = {row["pmid"]: row["pub_year"] for row in records}
    references = defaultdict(set)
    citers = defaultdict(set)
    for pmid, ref_type, ref_pmid in map(
        dict.values, brute_force.table(folder, "citation_links")
    ):
        if (
            ref_type == "Cites"
            and pmid != ref_pmid
            and pmid in years
            and ref_pmid in years
        ):
            references[pmid].add(ref_pmid)
            citers[ref_pmid].add(pmid)

    def get_later_citers(cited_pmids, year):
        dated_citers = (
            pmid
            for cited in cited_pmids
            for pmid in citers[cited]
            if None not in (years[pmid], year)
        )
        return {pmid for pmid in dated_citers if years[pmid] > year}

    counts = {}
    for pmid, cited_pmids in references.items():
        if direct := get_later_citers([pmid], years[pmid]):
            indirect = get_later_citers(cited_pmids, years[pmid])
            groups = direct - indirect, direct & indirect, indirect - direct
            counts[pmid] = (years[pmid], *map(len, groups))
    return counts


def assert_disruption_is_close(spark, folder):
    expected = exact_disruption_counts(folder)
    rows = article_disruption(spark, folder).collect()
    assert {row.pmid: row[1:4] for row in rows} == {
        p: counts[:3] for p, counts in expected.items()
    }
    for pmid, _, n_focal_only, n_both, n_refs_only, disruption in rows:
        assert abs(n_refs_only - expected[pmid][3]) <= 0.03 * sum(expected[pmid][1:])
        assert disruption == pytest.approx(
            (n_focal_only - n_both) / (n_focal_only + n_both + n_refs_only)
        )


def test_disruption_matches_brute_force(spark, folder):
    assert_disruption_is_close(spark, folder)


@pytest.mark.usefixtures("without_broadcasts")
def test_disruption_on_skewed_citation_graph(spark, tmp_path):
    rng, pmids = random.Random(0), range(1, 4000)
    edges = [(pmid, ref) for pmid in pmids for ref in (0, rng.randrange(pmid) // 20)]
    edges += [(150, pmid) for pmid in pmids]
    tables = {
        "citations": [
            make_citation(pmid, [], pub_year=1980 + pmid // 100) for pmid in (0, *pmids)
        ],
        "citation_links": [
            {"pmid": a, "ref_type": "Cites", "ref_pmid": b} for a, b in edges
        ],
    }
    assert_disruption_is_close(spark, awkward_tables.write(tmp_path, tables))


def test_digest_matches_brute_force(spark, folder):
    edition = brute_force.Edition.read(folder, "vocabulary")
    tree_paths = defaultdict(set)
    for row in brute_force.table(folder, "vocabulary"):
        tree_paths[row["descriptor_ui"]].add(
            tuple(brute_force.dot_prefixes(row["tree_number"]))
        )
    coverage = defaultdict(set)
    for pmid, descriptors in brute_force.article_descriptors(folder).items():
        for nodes in {
            nodes for descriptor in descriptors for nodes in tree_paths[descriptor]
        }:
            for depth, node in enumerate(nodes):
                coverage[node].add((pmid, nodes[depth + 1 :]))
    n_articles = len({pmid for entries in coverage.values() for pmid, _ in entries})
    selected = {}
    for node in sorted(coverage, key=len, reverse=True):
        residual_pmids = {
            pmid
            for pmid, descendants in coverage[node]
            if selected.keys().isdisjoint(descendants)
        }
        if 6 * len(residual_pmids) >= n_articles:
            selected[node] = len(residual_pmids), len(
                {pmid for pmid, _ in coverage[node]}
            )

    def find_parent(node):
        return max(
            (ancestor for ancestor in selected if node.startswith(f"{ancestor}.")),
            default=None,
        )

    rows = [
        (node, edition.names.get(node), find_parent(node), *counts)
        for node, counts in selected.items()
    ]
    assert collect_multiset(hierarchy_digest(spark, folder, one_in=6)) == Counter(rows)


def test_profile_matches_brute_force(spark, folder):
    def iter_occurrences(element, path, parent):
        text = "".join([element.text or "", *(child.tail or "" for child in element)])
        yield path, parent, text
        yield from (
            (f"{path}/@{name}", element, value) for name, value in element.items()
        )
        for child in element:
            yield from iter_occurrences(child, f"{path}/{child.tag}", element)

    occurrences_by_path = defaultdict(list)
    for row in brute_force.elements(folder):
        if row.tree is not None:
            for path, parent, value in iter_occurrences(
                row.tree, row.tree.tag, row.element_id
            ):
                occurrences_by_path[row.file_name, path].append(
                    (row.element_id, parent, value.strip(" \t\r\n"))
                )
    expected = Counter()
    for key, occurrences in occurrences_by_path.items():
        element_ids, parents, values = zip(*occurrences)
        n_numeric = sum(bool(re.fullmatch("[0-9]{1,18}", value)) for value in values)
        max_per_parent = max(Counter(parents).values())
        expected[
            *key,
            len(set(element_ids)),
            len(occurrences),
            max_per_parent,
            sum(map(bool, values)),
            n_numeric,
        ] = 1
    assert collect_multiset(xml_structure_profile_job(spark, folder)) == expected


def test_profile_quarantines_malformed_xml_and_warns_on_tag_mismatch(
    spark, store, caplog
):
    # The last element is malformed on purpose.
    rows = [
        (
            "a",
            "<R xmlns='u' xmlns:m='v' m:k=' 7 '>1<!-- x --><m:i/><![CDATA[2]]><m:i/>&#51;</R>",
        ),
        ("b", "<R>&</R>"),
    ]
    profile = profile_structure(
        store, spark.createDataFrame(rows, ["file_name", "xml_text"]), "R"
    )
    assert set(collect_multiset(profile)) == {
        ("a", "R", 1, 1, 1, 1, 1),
        ("a", "R/@m:k", 1, 1, 1, 1, 1),
        ("a", "R/m:i", 1, 2, 2, 0, 0),
    }
    assert collect_multiset(store.read("quarantined_elements")) == {rows[1]: 1}
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [("b",)]
