"""Test the Jaccard join and its building blocks against brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arbordex.llm.batches import rebatch, lengths_to_offsets
from arbordex.llm.components import connected_components, compute_component_labels
from arbordex.llm.divide_skip import InvertedIndex
from arbordex.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from arbordex.llm.shingle_sets import extract_shingles
from tests.helpers import collect_multiset, collect_dict
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
    split_words,
)


def shingle_set(text, size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(sets_by_id, min_percent):
    return {
        (left, right): (
            len(left_set & right_set),
            len(left_set & right_set) / len(left_set | right_set),
        )
        for (left, left_set), (right, right_set) in combinations(
            sorted(sets_by_id.items()), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= min_percent * len(left_set | right_set)
    }


def label_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_components(documents, size=5, min_percent=80):
    sets_by_id = {doc_id: shingle_set(text, size) for doc_id, text in documents}
    labels = label_components(
        sets_by_id, brute_force_similar_pairs(sets_by_id, min_percent)
    )
    return Counter(
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in sets_by_id.items()
    )


@pytest.fixture(scope="module")
def texts():
    """Corpus of duplicates, two large same-template clusters, an edit chain and a shared passage."""
    rng = random.Random(3)
    template = generate_words(rng, 100)
    passage = generate_words(rng, 30)
    word_lists = [
        apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(70)
    ]
    template_variant = apply_random_edits(rng, template, 3)
    word_lists += [
        apply_random_edits(rng, template_variant, rng.randint(0, 2)) for _ in range(30)
    ]
    revision = generate_words(rng, 90)
    for _ in range(30):
        word_lists.append(revision := apply_random_edits(rng, revision, 1))
    word_lists += [passage + generate_words(rng, rng.randint(0, 9)) for _ in range(40)]
    word_lists += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(40)]
    long_doc = generate_words(rng, 30_000)
    word_lists += [long_doc, apply_random_edits(rng, long_doc, 200), long_doc[:20_000]]
    texts = [" ".join(words) for words in word_lists] + 2 * EDGE_CASE_TEXTS
    texts += ["Ä b C", "Ä\tB\nc ", "ä b c", texts[0].upper()]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("abA é\n\t") | st.sampled_from([None, "w" * 40 + "x", "w" * 41]))
)
def test_shingle_hashing_preserves_overlap_counts(texts):
    shingles, offsets = extract_shingles(pa.array(texts, pa.string()), 3)
    hashed_sets = [set(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]
    reference_sets = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 60)), min_size=1, max_size=25), st.integers(1, 61)
)
def test_divide_skip_finds_all_records_meeting_min_overlap(
    excluded_tokens, min_overlap
):
    records = [set(range(61)) - tokens for tokens in excluded_tokens]
    tokens = np.array([token for record in records for token in record], np.int64)
    index = InvertedIndex(tokens, lengths_to_offsets(list(map(len, records))))
    for query, query_set in enumerate(records):
        overlaps = [
            (record, len(query_set & candidate))
            for record, candidate in enumerate(records[:query])
        ]
        expected = [
            (record, overlap) for record, overlap in overlaps if overlap >= min_overlap
        ]
        assert list(index.search(query, min_overlap, lambda record: record)) == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_label_is_smallest_reachable_node(edges):
    labels = compute_component_labels(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == label_components(range(30), edges)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 7))
def test_rebatch_preserves_rows_in_fixed_size_batches(chunks, size):
    batches = (pa.record_batch({"n": pa.array(chunk, pa.int64())}) for chunk in chunks)
    values = [value for chunk in chunks for value in chunk]
    expected = [values[start : start + size] for start in range(0, len(values), size)]
    assert [batch["n"].to_pylist() for batch in rebatch(batches, size)] == expected


@pytest.mark.parametrize("run_edges", [3, 1000])
def test_connected_components_of_path_star_and_self_loop(spark, run_edges):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(999, n) for n in range(100, 200)]
        + [(-5, -5)]
    )
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), 2, run_edges
    )
    nodes = {node for edge in edges[:-1] for node in edge}
    assert collect_dict(components, "node", "label") == label_components(
        nodes, edges[:-1]
    )


def test_components_and_links_match_brute_force_with_small_tiles(
    spark, texts, without_broadcasts
):
    documents = with_clashing_columns(
        make_documents(spark, texts), "block", "digest", "set_id"
    )
    join = JaccardJoin(documents, block_bytes=100_000, tile_sets=12)
    assert collect_multiset(join.components()) == expected_components(enumerate(texts))

    min_id_by_set = {
        shingle_set(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    links = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 80
    )
    assert collect_multiset(join.links()) == Counter(
        (*pair, *metrics) for pair, metrics in links.items()
    )


def test_components_match_brute_force_with_custom_parameters(spark, texts):
    join = JaccardJoin(make_documents(spark, texts), shingle_words=2, min_percent=93)
    assert collect_multiset(join.components()) == expected_components(
        enumerate(texts), 2, 93
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "p q r s t u v"),
        (4, "p q r s t u v w"),
        (5, "repeated row"),
        (5, "repeated row"),
        (6, None),
        (7, None),
        (8, "first text"),
        (9, "first text"),
        (9, "second text"),
        (10, "second text"),
        (None, "no id"),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "row", "component_id"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 4, 5, 6, 7, 8]


def test_empty_input_has_no_components_or_links(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().isEmpty() and join.links().isEmpty()
