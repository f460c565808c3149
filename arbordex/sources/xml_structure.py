"""Profile XML structure by counting element and attribute paths. Runs on executors."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.etree.ElementTree import Element

import pyarrow as pa

from arbordex.sources.xml_records import WHITE_SPACE, parse_tree

METRIC_COLUMNS = [
    "top_elements",
    "occurrences",
    "max_per_parent",
    "filled_values",
    "numeric_values",
]

_NUMBER = re.compile(r"[0-9]{1,18}")


def count_paths(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute METRIC_COLUMNS per batch by file_name and xml_path. Malformed rows pass through."""
    for batch in batches:
        metrics_by_path, rows = defaultdict(Counter), []
        for row in batch.to_pylist():
            if (root := parse_tree(row["xml_text"])) is None:
                rows.append(row)
                continue
            seen_paths = set()
            for path, value, sibling_count in _iter_path_occurrences(root):
                metrics = metrics_by_path[row["file_name"], path]
                value = value.strip(WHITE_SPACE)
                metrics["top_elements"] += path not in seen_paths
                metrics["occurrences"] += 1
                metrics["max_per_parent"] = max(
                    metrics["max_per_parent"], sibling_count
                )
                metrics["filled_values"] += bool(value)
                metrics["numeric_values"] += bool(_NUMBER.fullmatch(value))
                seen_paths.add(path)
        for (file_name, path), metrics in metrics_by_path.items():
            rows.append({"file_name": file_name, "xml_path": path, **metrics})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_path_occurrences(root: Element) -> Iterator[tuple[str, str, int]]:
    """Yield (path, direct text, occurrences within its parent) for each element and attribute."""
    stack = [(root, root.tag, 1)]
    while stack:
        element, path, sibling_count = stack.pop()
        text = element.text or ""
        if len(element):
            text += "".join(child.tail or "" for child in element)
            tag_counts = Counter(child.tag for child in element)
            stack += [
                (child, f"{path}/{child.tag}", tag_counts[child.tag])
                for child in element
            ]
        yield path, text, sibling_count
        for name, value in element.items():
            if name.partition(":")[0] != "xmlns":
                yield f"{path}/@{name}", value, 1
