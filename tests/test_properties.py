"""Property-based tests over arbitrary hierarchies and descriptor assignments."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from arbordex import annotate, citation_report, schemas, subtree_report
from arbordex.operators.articles import article_outlines
from arbordex.operators.outlines import ROOT_NODE, count_articles_per_node
from tests.brute_force import dot_prefixes
from tests.helpers import collect_multiset, make_citation, collect_dict, make_vocabulary

# Outlines depend on sort order, so paths include characters that sort before and after ".".
PATHS = st.builds(
    str.__add__, st.sampled_from(["", "A", "A.", "A."]), st.text("A-..1", max_size=5)
)
DESCRIPTORS = st.sampled_from("abcdefgh")
LINES = st.lists(st.tuples(DESCRIPTORS, st.none(), PATHS), min_size=20, max_size=40)
RECORDS = st.lists(
    st.tuples(st.integers(0, 15), st.lists(DESCRIPTORS, max_size=3)), min_size=20
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(LINES, RECORDS)
def test_counting_methods_agree_and_ignore_duplicates(spark, vocabulary_rows, records):
    pmids_by_node = defaultdict(set)
    for pmid, descriptors in records:
        paths = [
            path for descriptor, _, path in vocabulary_rows if descriptor in descriptors
        ]
        for node in {node for path in paths for node in dot_prefixes(path)}:
            pmids_by_node[node].add(pmid)
            pmids_by_node[ROOT_NODE].add(pmid)

    vocabulary = make_vocabulary(spark, *vocabulary_rows)
    citations = spark.createDataFrame(
        [make_citation(*record) for record in records], schemas.CITATIONS
    )
    counts = count_articles_per_node(article_outlines(citations, vocabulary), top=True)
    assert collect_dict(counts, "tree_number", "articles") == {
        n: len(pmids) for n, pmids in pmids_by_node.items()
    }

    duplicated_annotations = annotate(citations.union(citations), vocabulary)
    two_step_report = subtree_report(duplicated_annotations, vocabulary, "A")
    assert collect_multiset(two_step_report) == collect_multiset(
        citation_report(citations, vocabulary, "A")
    )
