"""Round-trip tests for the annotation CSV writer and its batch and streaming readers."""

from collections import Counter

import pytest

from arbordex import schemas
from arbordex.operators.reports import count_articles, filter_subtree
from arbordex.sources import annotation_csv
from arbordex.streaming import feeds
from arbordex.streaming.sink import run_available, write_to_store
from tests.helpers import collect_multiset, read_csv_files

# Synthetic values that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    '"\n',
    ",",
    " ",
    "\\",
    '\\"',
    "\\\n",
    "\n#",
    "é",
]


def make_edge_case_rows(first):
    """Build rows with edge cases in every string field.

    The first row uses `first`, which a reader might misdetect as the line separator.
    """
    texts = [first, *EDGE_CASE_STRINGS]
    return [(i, f"{text}D", text, f"A11.1{text}") for i, text in enumerate(texts)] + [
        (None,) * 4
    ]


@pytest.mark.parametrize("first", ["plain", "\n", "\r", "\r\n"])
def test_round_trip_preserves_line_breaks_in_every_field(spark, store, tmp_path, first):
    rows = make_edge_case_rows(first)
    output_dir = str(tmp_path / "annotations")
    annotations = spark.createDataFrame(rows, schemas.ANNOTATIONS).coalesce(1)
    annotation_csv.write_annotations(annotations, output_dir)

    strict_df = annotation_csv.read_annotations(spark, output_dir)
    assert collect_multiset(strict_df) == Counter(rows)
    assert collect_multiset(
        count_articles(filter_subtree(strict_df))
    ) == collect_multiset(count_articles(annotations.dropna()))
    permissive_df = annotation_csv.read_annotations_permissive(spark, output_dir)
    assert collect_multiset(permissive_df) == Counter((*row, None) for row in rows)
    stream_df = feeds.read_annotation_stream(spark, output_dir)
    run_available(
        write_to_store(
            stream_df, store, lambda commit, batch: commit.append("rows", batch)
        )
    )
    assert collect_multiset(store.read("rows")) == Counter(rows)


def test_writer_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(annotation_csv, "ROWS_PER_FILE", 4)
    annotations = spark.createDataFrame(
        10 * [(1, "D", "N", "A")], schemas.ANNOTATIONS
    ).coalesce(1)
    annotation_csv.write_annotations(annotations, str(tmp_path))
    assert sorted(text.count("\n") for text in read_csv_files(tmp_path).values()) == [
        2,
        4,
        4,
    ]
