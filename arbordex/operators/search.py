"""Saved Boolean subject searches, all evaluated in a single pass over the articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    length,
    size,
    struct,
    transform,
    when,
)

from arbordex.operators.articles import collect_per_article
from arbordex.operators.joins import broadcast_if_small
from arbordex.operators.vocabulary import Vocabulary
from arbordex.storage.workspace import materialize

_CLAUSE_COLUMNS = ["all_of", "any_of", "none_of"]


class SavedSearches:
    """Boolean searches over nodes, where each node matches its entire subtree.

    An article matches if it falls under every all_of node, at least one any_of node (if any are
    given) and no none_of node. A search with neither all_of nor any_of nodes matches nothing.
    Searches are indexed by node, so each article is tested only against candidate searches.
    """

    def __init__(self, searches: DataFrame, vocabulary: Vocabulary) -> None:
        cleaned = searches.withColumns(
            {clause: _clause_nodes(clause) for clause in _CLAUSE_COLUMNS}
        )
        search_nodes = cleaned.select(
            explode(concat(*_CLAUSE_COLUMNS)).alias("tree_number")
        )
        closure = vocabulary.closure().join(search_nodes, "tree_number", "left_semi")
        closure = materialize(closure.select("descriptor_ui", "tree_number"))
        self._searched_closure = vocabulary.lookup(closure)
        self._index = broadcast_if_small(materialize(_build_search_index(cleaned)))

    def match(
        self, citations: DataFrame, keys: tuple[str, ...] = ("pmid",)
    ) -> DataFrame:
        """Group the citations by `keys` and return one (search_id, *keys) row per match."""
        return (
            collect_per_article(citations, self._searched_closure, "nodes", keys=keys)
            .withColumn("trigger", explode("nodes"))
            .join(self._index, "trigger")
            .filter(~arrays_overlap("none_of", "nodes"))
            .filter((size("any_of") == 0) | arrays_overlap("any_of", "nodes"))
            .filter(
                (size("all_of") <= 1) | (size(array_except("all_of", "nodes")) == 0)
            )
            .select("search_id", *keys)
            .distinct()
        )


def _clause_nodes(clause: str) -> Column:
    return coalesce(array_distinct(array_compact(clause)), array())


def _build_search_index(searches: DataFrame) -> DataFrame:
    """Index each search by its most specific all_of node, falling back to every any_of node."""
    has_required = size("all_of") > 0
    by_length = transform(
        "all_of", lambda node: struct(length(node), node.alias("node"))
    )
    longest = array(array_max(by_length)["node"])
    return searches.select(
        explode(when(has_required, longest).otherwise(col("any_of"))).alias("trigger"),
        "search_id",
        "all_of",
        when(has_required, col("any_of")).otherwise(array()).alias("any_of"),
        "none_of",
    )
