"""Helpers for building test inputs and collecting results."""

import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

from arbordex import schemas
from arbordex.operators.vocabulary import Vocabulary

WEEK_START = datetime(2018, 8, 6, tzinfo=UTC)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_dict(df, key_column, value_column):
    """Collect two columns as a dict, asserting that the keys are unique."""
    rows = df.select(key_column, value_column).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def read_csv_files(directory):
    """Return the contents of each CSV file in a directory, keyed by file name."""
    return {path.name: path.read_text() for path in Path(directory).glob("*.csv")}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def timestamp_at_hour(hours):
    """Return the timestamp `hours` after WEEK_START, or None if `hours` is None."""
    return None if hours is None else WEEK_START + timedelta(hours=hours)


def make_citation(pmid, descriptors, version=1, **content):
    """Build a citation row whose headings have the given descriptors."""
    headings = [
        {"descriptor_ui": descriptor, "major_topic": "N"} for descriptor in descriptors
    ]
    return {"pmid": pmid, "pmid_version": version, "headings": headings, **content}


def update(update_id, pmid, revised, descriptors=None, received=0):
    """Build an upsert message, or a delete if `descriptors` is None. Times are hour offsets."""
    content = (
        {"pmid": pmid} if descriptors is None else make_citation(pmid, descriptors)
    )
    return content | {
        "update_id": update_id,
        "change_kind": "delete" if descriptors is None else "upsert",
        "revised_at": timestamp_at_hour(revised),
        "received_at": timestamp_at_hour(received),
    }


def make_vocabulary(spark, *lines):
    """Build a Vocabulary from (descriptor, name, tree number) tuples."""
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines, 1)]
    return Vocabulary(spark.createDataFrame(numbered_lines, schemas.VOCABULARY))


def record_xml(pmid, *descriptors, inside="", tag="ArticleRecord"):
    """Build an XML record with one heading per descriptor, each with MajorTopicYN set to N."""
    headings = "".join(
        f'<MeshHeading><DescriptorName UI="{ui}" MajorTopicYN="N">x</DescriptorName></MeshHeading>'
        for ui in descriptors
    )
    return (
        f'<{tag}>\n<MedlineCitation><PMID Version="1">{pmid}</PMID>{inside}'
        f"<MeshHeadingList>{headings}</MeshHeadingList></MedlineCitation>\n</{tag}>"
    )


def write_gzip(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(content.encode() if isinstance(content, str) else content)
    )
    return str(path)


def write_delivery(path: Path, *elements: str) -> str:
    prolog = '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE ArticleRecordSet SYSTEM "no.dtd">'
    lines = [prolog, "<ArticleRecordSet>", *elements, "</ArticleRecordSet>", ""]
    return write_gzip(path, "\n".join(lines))
