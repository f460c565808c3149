"""Test analyses against hand-computed results on small catalogues."""

import math

import pytest

from arbordex.analyses import analyses
from tests import awkward_tables
from tests.helpers import make_citation

VOCABULARY = [
    ("S", "Stem Cells", "A11.1.1"),
    ("S", "stem", "A11.1.1"),
    ("T", "Cellé", "A11.1.2."),
    ("U", None, "A11.2"),
    ("B", "Cells, Cells", "B01.1"),
    ("C", "Stem Cells", "C04.1"),
    ("F", "...", "F01"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs an analysis and returns its sorted rows.

    It takes the analysis name, citations and optional (pmid, ref_type, ref_pmid) links.
    """

    def run_analysis(name, citations, links=()):
        def to_records(table_name, rows):
            return [
                dict(zip(awkward_tables.TABLE_SCHEMAS[table_name], row)) for row in rows
            ]

        tables = {
            "citations": citations,
            "citation_links": to_records("citation_links", links),
            "vocabulary": to_records(
                "vocabulary", ((n, *line) for n, line in enumerate(VOCABULARY))
            ),
        }
        result = analyses()[name](spark, awkward_tables.write(tmp_path, tables))
        return sorted(map(tuple, result.collect()), key=repr)

    return run_analysis


def catalogue(*descriptor_sets, **fields):
    """Build one citation per string of descriptor IDs, with PMIDs starting at 1."""
    return [
        make_citation(pmid, descriptors, **fields)
        for pmid, descriptors in enumerate(descriptor_sets, 1)
    ]


def test_retraction_exposure(run):
    links = [
        (4, "RetractionOf", 1),
        (2, "Cites", 1),
        (2, "Cites", 1),
        (3, "CommentOn", 1),
    ]
    assert run("retraction_exposure", catalogue("U", "UF", "F", "C"), links) == [
        ("A11", None, 2, 1, 1),
        ("A11.2", None, 2, 1, 1),
        ("F01", "...", 2, 0, 1),
    ]


def test_field_citation_impact(run):
    # In 2000, the mean citation count is (3 + 1) / 2 for A11 and (1 + 0) / 2 for F01.
    articles = [
        *catalogue("S", "SF", "F", pub_year=2000),
        make_citation(4, "S", pub_year=2001),
    ]
    links = [
        (pmid, "Cites", ref) for pmid, ref in [(2, 1), (3, 1), (4, 1), (4, 2), (3, 3)]
    ]
    assert run("field_citation_impact", articles, links) == [
        (1, 2000, 3, 2.0, 1.5),
        (2, 2000, 1, 1.25, 0.8),
        (3, 2000, 0, 0.5, 0.0),
        (4, 2001, 0, 0.0, None),
    ]


@pytest.mark.parametrize(
    ("others", "expected"),
    [("F F F F", [("S", 1, "C", 1, "B")]), ("F F F", []), ("SC" + 9 * " F", [])],
)
def test_indirect_subject_links(run, others, expected):
    # B links S and C when 2 * N >= 2 * 2 * 4 (at least 8 articles), unless S and C co-occur.
    articles = catalogue("SB", "SB", "CB", "CB", *others.split())
    assert run("indirect_subject_links", articles) == expected


def test_emerging_subjects(run):
    pub_years = {
        "S": [2008, 2009, 2013, *5 * [2014]],
        "U": [*5 * [2018], 2019, None],
        "C": 4 * [2016],
    }
    descriptor_years = [(ui, year) for ui, years in pub_years.items() for year in years]
    articles = [
        make_citation(pmid, ui, pub_year=year)
        for pmid, (ui, year) in enumerate(descriptor_years)
    ]
    assert run("emerging_subjects", articles) == [
        ("A11", 1, "A11.2", None, 0, 5, 6.0),
        ("A11", 2, "A11.1", None, 2, 5, 2.0),
        ("A11", 3, "A11.1.1", "stem", 2, 5, 2.0),
    ]


def test_frequent_descriptor_sets(run):
    articles = catalogue("BCFS", "SFCB", "BCFSS", "BCF", "BTU", "BTU", "U", "T", "?")
    assert run("frequent_descriptor_sets", articles) == [
        ("B C F S", 4, 3, 3 / 8),
        ("B C F", 3, 4, 4 / 8),
        ("B C S", 3, 3, 3 / 8),
        ("B F S", 3, 3, 3 / 8),
        ("C F S", 3, 3, 3 / 8),
    ]


def test_journal_subject_profile(run):
    # Four articles are eligible: two are in A11 and all four are in F01.
    articles = catalogue("STF", "UF", journal_id="J1") + [
        make_citation(3, "F", journal_id="J1"),
        make_citation(3, "", version=2, journal_id="J2"),
        make_citation(4, "F", journal_id="J2"),
        make_citation(5, "S"),
        make_citation(6, "?", journal_id="J2"),
    ]
    assert run("journal_subject_profile", articles) == [
        ("J1", "A11", 2, 1.0, 2.0),
        ("J1", "F01", 2, 1.0, 1.0),
        ("J2", "F01", 2, 1.0, 1.0),
    ]


def test_descriptor_similarity(run):
    # U's only common ancestor with S and T is the root A11, which is excluded.
    rows = run("descriptor_similarity", catalogue("S", "T", "ST", "U", "F", "F"))
    assert rows == [("S", "T", "A11.1", 3, pytest.approx(math.log(6 / 3)))]


def test_descriptor_mentions(run):
    texts = {
        "title": "STEM-cells cells; cells. Stems, celle\u0301",
        "abstract_text": "celle stem",
    }
    articles = [
        make_citation(1, "C", title="stem stem"),
        make_citation(1, "", version=2, **texts),
    ]
    assert run("descriptor_mentions_job", articles) == [
        (1, "B", 2, 0, False),
        (1, "C", 1, 0, True),
        (1, "S", 1, 1, False),
        (1, "T", 1, 0, False),
    ]


def test_link_statuses(run):
    pub_years = {1: 2000, 2: 2001, 3: None, 4: 1999}
    expected = [
        (1, "Cites", 1, 1, "self"),
        (1, "Cites", 2, 1, "future"),
        (1, "Cites", 3, 1, "circular"),
        (1, "Cites", 4, 2, "ok"),
        (1, "Cites", 9, 1, "unknown"),
        (2, "Cites", 1, 1, "circular"),
        (2, "CommentOn", 1, 1, "ok"),
        (3, "Cites", 2, 1, "circular"),
        (4, "Cites", 1, 1, "future"),
        (9, "Cites", None, 2, "no_target"),
    ]
    articles = [
        make_citation(pmid, "", pub_year=year) for pmid, year in pub_years.items()
    ]
    links = [row[:3] for row in expected for _ in range(row[3])]
    assert run("citation_link_validation_job", articles, links) == expected
