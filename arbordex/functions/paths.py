"""Column expressions for tree numbers, the dotted paths that locate a subject in the hierarchy.

Tree numbers are materialized paths: a node's ancestors are its prefixes, so no edge table is needed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    length,
    lit,
    replace,
    rtrim,
    sequence,
    substring_index,
    transform,
    when,
)

# Default roots of the report subtree and the comparison subtree.
DEFAULT_ROOT = "A11"
DEFAULT_OTHER_ROOT = "C04"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def position(path: Column | str) -> Column:
    """Normalize a tree number to its node path by stripping trailing dots."""
    return rtrim(path, lit("."))


def depth(node: Column | str) -> Column:
    """Return the number of segments in a node's path; a top-level branch has depth 1."""
    return length(node) - length(replace(node, lit("."))) + 1


def branch(node: Column | str) -> Column:
    """Return the top-level branch, which is the first path segment."""
    return substring_index(node, ".", 1)


def parent(node: Column | str) -> Column:
    """Return the parent path, or null for a top-level branch."""
    return when(~is_top_level(node), first_segments(node, depth(node) - 1))


def prefixes(node: Column | str) -> Column:
    """Return all dot-delimited prefixes, shortest first, including the node itself."""
    return transform(sequence(lit(1), depth(node)), lambda n: first_segments(node, n))


def proper_prefixes(node: Column | str) -> Column:
    """Return `prefixes` excluding the node itself."""
    return array_remove(prefixes(node), _to_column(node))


def ancestors(path: Column | str) -> Column:
    """Return a tree number's ancestors and its own node: `A11.118.` gives `[A11, A11.118]`."""
    return array_remove(prefixes(position(path)), "")


def is_top_level(node: Column | str) -> Column:
    """Return whether a node is at the top level."""
    return ~_to_column(node).contains(".")


def is_descendant(node: Column | str, root: str) -> Column:
    """Return whether a node is strictly below `root`; neither `A11` nor `A110.5` is below `A11`."""
    return _to_column(node).startswith(root + ".")


def first_segments(node: Column | str, count: Column) -> Column:
    """Return the first `count` segments of a path."""
    return call_function("substring_index", _to_column(node), lit("."), count)
