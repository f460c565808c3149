"""Small edge-case input tables with nulls, duplicates, ties, cycles and irregular tree paths.

All content, including the deliberately malformed XML and CSV, is synthetic.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import timestamp_at_hour, record_xml

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_QUALIFIER = pa.struct({"qualifier_ui": _TEXT, "major_topic": _TEXT})
_HEADING = {"descriptor_ui": _TEXT, "major_topic": _TEXT}
_CONTENT = {
    "pmid_version": _INT,
    "journal_id": _TEXT,
    "pub_year": _INT,
    "lang": _TEXT,
    "title": _TEXT,
    "abstract_text": _TEXT,
    "headings": pa.list_(pa.struct(_HEADING | {"qualifiers": pa.list_(_QUALIFIER)})),
}
_MESSAGE = {"change_kind": _TEXT, "revised_at": _TIME, "received_at": _TIME}
_LINE_FIELDS = ["descriptor_ui", "descriptor_name", "tree_number"]
_CLAUSE_COLUMNS = ["all_of", "any_of", "none_of"]
TABLE_SCHEMAS = {
    "citations": {"pmid": _LONG} | _CONTENT,
    "citation_updates": {"update_id": _LONG, "pmid": _LONG} | _MESSAGE | _CONTENT,
    "citation_links": {"pmid": _LONG, "ref_type": _TEXT, "ref_pmid": _LONG},
    "citation_xml": {
        "element_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIME,
        "xml_text": _TEXT,
    },
    "annotation_archive": {"pmid": _LONG} | _HEADING | {"tree_number": _TEXT},
    "vocabulary": {"line_no": _LONG} | dict.fromkeys(_LINE_FIELDS, _TEXT),
    "vocabulary_lines": {"line_no": _LONG, "line_text": _TEXT},
    "subject_searches": {"search_id": _LONG}
    | dict.fromkeys(_CLAUSE_COLUMNS, pa.list_(_TEXT)),
}

_PATHS = (
    "A11 A11. A11.1 A11.1. A11.1.1 A11.1.2 A11.1.2.3 A11.2 A11.2.7.7 A11..5 A11.é A110.5 a11.1 "
    "C04 C04.1 C04.1.1 C04.2.. C04.3.3 B01 B01.1 B01.2 B01.2.1 .X ... Z9"
).split()
_DESCRIPTORS = [f"D{number:02d}" for number in range(40)] + ["D01 ", "Dé", "D𝛅"]
_UNKNOWN_DESCRIPTORS = [None, "", "d01", " D02", "dé", "D99"]
_NAMES = [
    None,
    "Cells",
    " padded ",
    "Cells, Cultured",
    'say "hi"',
    "back\\slash,\\",
    "naïve",
]
_FLAGS = ["Y", "N", "N", "y", None]
_EDGE_CASE_LINES = [
    "",
    "  ",
    "D01,short",
    "D01,short,",
    ",no id,A11.9",
    'D02,"open,A11.8',
    "D03,n,Z9,x",
]
_ARRIVALS = {"a.xml.gz": 2, "b c.xml.gz": 1, "d[1]+%41.xml.gz": 2, "e.xml.gz": 0}


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table in random order."""
    rng = random.Random(seed)
    pmids = [*rng.sample(range(1, 2000), 150), 0, -7, 10**17]
    vocabulary = _generate_vocabulary(rng)
    tables = {
        "vocabulary": vocabulary,
        "vocabulary_lines": _generate_next_edition(rng, vocabulary),
        "citations": _generate_citations(rng, pmids),
        "citation_updates": _generate_updates(rng, [*pmids[:25], *range(3000, 3010)]),
        "citation_links": _generate_links(rng, pmids),
        "citation_xml": _generate_elements(rng),
        "annotation_archive": _generate_archive(rng, pmids[:20]),
        "subject_searches": _generate_searches(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_nullable_list(rng, make_item, max_items):
    """Return None or a list of up to `max_items` items, some of which may be None."""
    if rng.random() < 0.08:
        return None
    return [
        make_item() if rng.random() > 0.05 else None
        for _ in range(rng.randint(0, max_items))
    ]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_descriptor(rng):
    pool = rng.choices(
        [_DESCRIPTORS[:8], _DESCRIPTORS, _UNKNOWN_DESCRIPTORS], [13, 6, 1]
    )[0]
    return rng.choice(pool)


def _generate_vocabulary(rng):
    lines = [
        (descriptor, rng.choice(_NAMES), path)
        for descriptor in _DESCRIPTORS[1:]
        for path in rng.sample(_PATHS, rng.randint(1, 3))
    ]
    lines = _with_duplicates(rng, [*lines, (_DESCRIPTORS[0], "Nowhere", "..")])
    return [
        dict(zip(_LINE_FIELDS, line), line_no=3 * i) for i, line in enumerate(lines)
    ]


def _generate_next_edition(rng, vocabulary):
    lines = ["D99,New,A11.3.1", *_EDGE_CASE_LINES]
    for row in vocabulary:
        name = (row["descriptor_name"] or "").replace('"', '""')
        path = rng.choice(_PATHS) if rng.random() < 0.1 else row["tree_number"]
        if row["descriptor_ui"] != "D05":
            lines.append(f'{row["descriptor_ui"]},"{name}",{path}')
    return [{"line_no": 2 * i + 5, "line_text": line} for i, line in enumerate(lines)]


def _generate_content(rng):
    def make_qualifier():
        return {
            "qualifier_ui": rng.choice(["Q1", "Q2", None]),
            "major_topic": rng.choice(_FLAGS),
        }

    def make_heading():
        heading = {
            "descriptor_ui": _random_descriptor(rng),
            "major_topic": rng.choice(_FLAGS),
        }
        return heading | {"qualifiers": _random_nullable_list(rng, make_qualifier, 2)}

    return {
        "journal_id": rng.choice(["J1", "J1", "J2", "j2", None]),
        "pub_year": rng.choice([*range(2008, 2020), 2015, 2016, 1809, -(2**31), None]),
        "lang": rng.choice(["eng", "ENG", "fre", None]),
        "title": rng.choice(["On cells", "ON CELLS", " naïve growth ", "", None]),
        "abstract_text": rng.choice(["Cultured cells grow.", "...", None]),
        "headings": _random_nullable_list(rng, make_heading, 14),
    }


def _generate_citations(rng, pmids):
    rows = [
        {"pmid": pmid, "pmid_version": version} | _generate_content(rng)
        for pmid in pmids
        for version in rng.sample([1, 2, 3], rng.choice([1, 1, 1, 2]))
    ]
    content_duplicates = [rows[0] | {"pmid": 5000 + i} for i in range(8)]
    return _with_duplicates(rng, rows + content_duplicates)


def _generate_updates(rng, pmids):
    rows = [
        {
            "update_id": update_id,
            "pmid": pmids[0] if update_id % 3 == 0 else rng.choice(pmids),
            "change_kind": rng.choice(["upsert"] * 4 + ["delete", "DELETE"]),
            "revised_at": timestamp_at_hour(
                rng.choice([None, 0, 0.0001, 1, 167.9999, 168, 200, 400])
            ),
            "received_at": timestamp_at_hour(rng.choice([0, 48, 49, 216, 300, 900])),
            "pmid_version": rng.choice([1, 2, None]),
        }
        | _generate_content(rng)
        for update_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_links(rng, pmids):
    endpoints = [*pmids, *[pmids[0]] * 40, 9999]
    rows = [
        {
            "pmid": rng.choice(endpoints),
            "ref_type": rng.choice(["Cites"] * 8 + ["cites", "CommentOn"]),
            "ref_pmid": rng.choice([*endpoints, None]),
        }
        for _ in range(400)
    ]
    return _with_duplicates(rng, rows)


def _generate_elements(rng):
    def make_element():
        pmid = rng.randint(1, 40)
        descriptors = filter(
            None, (_random_descriptor(rng) for _ in range(rng.randint(0, 5)))
        )
        record = record_xml(
            rng.choice([pmid] * 6 + [f" 00{pmid}\n", "7x", ""]), *descriptors
        )
        edge_cases = [
            record[: rng.randrange(len("<ArticleRecord>"), len(record))],
            record.replace("</PMID>", "</PMID><Note>a & b</Note>"),
            record.replace("</PMID>", "</PMID><Unclosed>"),
            record.replace("</PMID>", f"</PMID><!-- {record_xml(77, 'D01')} -->"),
            record.replace(
                "</PMID>", f"</PMID><Note><![CDATA[{record_xml(78, 'D01')}]]></Note>"
            ),
            record.replace(' MajorTopicYN="N"', rng.choice(["", " MajorTopicYN=''"])),
            record.replace("PMID", "pmid"),
            f"<DeleteCitation><PMID>{pmid}</PMID><PMID> 0{pmid + 1}</PMID></DeleteCitation>",
            record_xml(pmid, "D01", tag="BookRecord"),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.5 else record

    texts = [*(make_element() for _ in range(120)), "<BookRecord/>"]
    rows = [{"element_id": 10 * i, "xml_text": text} for i, text in enumerate(texts)]
    files = [
        {"file_name": name, "received_at": timestamp_at_hour(hour)}
        for name, hour in _ARRIVALS.items()
    ]
    return [row | files[i // 40] for i, row in enumerate(rows)]


def _generate_archive(rng, pmids):
    rows = [
        {
            "pmid": rng.choice([*pmids, None]),
            "descriptor_ui": _random_descriptor(rng),
            "major_topic": rng.choice([*_FLAGS, ""]),
            "tree_number": rng.choice([*_PATHS, None, "", "A11.1 ", 'A11.x,"y"']),
        }
        for _ in range(600)
    ]
    return _with_duplicates(rng, [*rows, {"tree_number": "A11.404"}, {}])


def _generate_searches(rng):
    def make_clause():
        return _random_nullable_list(rng, lambda: rng.choice([*_PATHS, "A1"]), 2)

    return [
        {"search_id": i} | {column: make_clause() for column in _CLAUSE_COLUMNS}
        for i in range(60)
    ]
