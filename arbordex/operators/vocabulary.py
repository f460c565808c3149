"""The subject vocabulary and its derived lookup tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    max_by,
    nullif,
    octet_length,
    sort_array,
)

from arbordex.functions import paths
from arbordex.operators.joins import ROW_OVERHEAD_BYTES
from arbordex.session import broadcast_limit


@dataclass(frozen=True)
class Vocabulary:
    """One edition of the vocabulary.

    `lines` has one row per descriptor and position: line_no, descriptor_ui, descriptor_name and
    tree_number.
    """

    lines: DataFrame

    def descriptors(self, below: str | None = None) -> DataFrame:
        """Return distinct descriptor_ui values, optionally limited to descendants of `below`."""
        lines = self.lines
        if below is not None:
            lines = lines.filter(
                paths.is_descendant(paths.position("tree_number"), below)
            )
        return lines.select("descriptor_ui").distinct()

    def positions(self) -> DataFrame:
        """Return distinct (descriptor_ui, tree_number) pairs with trailing dots stripped."""
        position = paths.position("tree_number").alias("tree_number")
        return self.lines.select("descriptor_ui", position).distinct()

    def entries(self) -> DataFrame:
        """Return each descriptor's name, taken from its last line, and its sorted `positions`."""
        return self.lines.groupBy("descriptor_ui").agg(
            nullif(max_by("descriptor_name", "line_no"), lit("")).alias(
                "descriptor_name"
            ),
            sort_array(collect_set(paths.position("tree_number"))).alias("positions"),
        )

    def nodes(self) -> DataFrame:
        """Return every tree_number in the hierarchy, including ancestors missing from `lines`."""
        node = explode(paths.ancestors("tree_number")).alias("tree_number")
        return self.lines.select(node).distinct()

    def closure(self) -> DataFrame:
        """Return a (descriptor_ui, tree_number) row for each position and each of its ancestors."""
        node = explode(paths.ancestors("tree_number")).alias("tree_number")
        return self.lines.select("descriptor_ui", node).distinct()

    def branches(self) -> DataFrame:
        """Return the closure rows for top-level nodes."""
        branch = paths.branch("tree_number").alias("tree_number")
        branches = self.lines.select("descriptor_ui", branch)
        return branches.filter(col("tree_number") != "").distinct()

    def outline_entries(self, below: str | None = None) -> DataFrame:
        """Return (descriptor_ui, entry) rows for outlines; entries are dot-terminated positions."""
        position = col("tree_number")
        in_scope = (
            (position != "") if below is None else paths.is_descendant(position, below)
        )
        entry = concat(position, lit(".")).alias("entry")
        return self.positions().filter(in_scope).select("descriptor_ui", entry)

    def node_lists(self) -> DataFrame:
        """Return the closure as one sorted tree_numbers array per descriptor_ui."""
        nodes = array_distinct(flatten(collect_set(paths.ancestors("tree_number"))))
        return self.lines.groupBy("descriptor_ui").agg(
            sort_array(nodes).alias("tree_numbers")
        )

    def node_names(self) -> DataFrame:
        """Return one node_name per raw tree_number, using the last line when names conflict."""
        name = max_by("descriptor_name", "line_no").alias("node_name")
        return self.lines.groupBy("tree_number").agg(name)

    def broader_links(self) -> DataFrame:
        """Return (descriptor_ui, broader_ui) pairs where broader_ui is at an ancestor position."""
        positions = self.positions()
        ancestor = explode(paths.proper_prefixes("tree_number")).alias("tree_number")
        broader_positions = positions.withColumnRenamed("descriptor_ui", "broader_ui")
        return (
            positions.select("descriptor_ui", ancestor)
            .join(self.lookup(broader_positions), "tree_number")
            .filter(col("descriptor_ui") != col("broader_ui"))
            .select("descriptor_ui", "broader_ui")
            .distinct()
        )

    def size(self) -> DataFrame:
        """Return one row counting the raw lines, descriptors, tree numbers and positions."""
        return self.lines.agg(
            count("*").alias("n_lines"),
            count_distinct("descriptor_ui").alias("n_descriptors"),
            count_distinct("tree_number").alias("n_tree_numbers"),
            count_distinct("descriptor_ui", "tree_number").alias("n_positions"),
        )

    def lookup(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint to `table` if the closure's estimated size is within the limit.

        `table` must be no larger than the closure. If the closure is too large, the table is left
        to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
        """
        return broadcast(table) if self._fits_broadcast else table

    @cached_property
    def _fits_broadcast(self) -> bool:
        line = concat_ws("", "descriptor_ui", "descriptor_name", "tree_number")
        line_bytes = paths.depth("tree_number") * (
            octet_length(line) + ROW_OVERHEAD_BYTES
        )
        closure_bytes = self.lines.agg(F.sum(line_bytes)).first()[0] or 0
        return closure_bytes <= broadcast_limit(self.lines.sparkSession)
