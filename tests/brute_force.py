"""Naive reference implementations for logic with no SQL oracle, independent of the library."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq


def table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def dot_prefixes(path):
    path = path.rstrip(".")
    prefix_ends = [i for i, character in enumerate(path + ".") if character == "."]
    return [path[:end] for end in prefix_ends if end]


def parse_line_fields(line):
    """Return the first three fields, splitting on commas preceded by an even number of quotes."""
    delimiter_positions = [
        i for i, c in enumerate(line) if c == "," and line.count('"', 0, i) % 2 == 0
    ]
    spans = zip([-1, *delimiter_positions], [*delimiter_positions, len(line)])
    fields = [line[start + 1 : end].replace('"', "") or None for start, end in spans]
    return tuple([*fields, None, None][:3])


@dataclass
class Edition:
    nodes: dict = field(default_factory=lambda: defaultdict(set))
    names: dict = field(default_factory=dict)

    @classmethod
    def read(cls, data_dir, table_name):
        edition = cls()
        for row in sorted(table(data_dir, table_name), key=lambda row: row["line_no"]):
            fields = (
                parse_line_fields(row["line_text"])
                if "line_text" in row
                else [*row.values()][1:]
            )
            descriptor, node_name, path = fields
            if descriptor and path:
                edition.nodes[descriptor].update(dot_prefixes(path))
                edition.names[path] = node_name
        return edition

    def nodes_of(self, descriptors):
        return {
            node
            for descriptor in descriptors
            for node in self.nodes.get(descriptor, ())
        }


@dataclass
class Element:
    element_id: int
    file_name: str
    received_at: object
    xml_text: str

    def __post_init__(self):
        try:
            self.tree = ElementTree.fromstring(self.xml_text)
        except ElementTree.ParseError:
            self.tree = None

    def text(self, path):
        node = self.tree.find(f"MedlineCitation/{path}")
        return None if node is None else "".join(node.itertext()).strip(" \t\r\n")

    @property
    def status(self):
        if self.tree is None:
            return "malformed"
        if self.tree.tag != "ArticleRecord":
            return "deletion" if self.tree.tag == "DeleteCitation" else "other"
        if self.text("PMID") is None:
            return "missing_id"
        if not re.fullmatch("[0-9]{1,18}", self.text("PMID")):
            return "bad_id"
        return "ok" if self.headings else "no_headings"

    @property
    def pmid(self):
        return int(self.text("PMID")) if self.status in ("ok", "no_headings") else None

    @property
    def headings(self):
        names = self.tree.findall(
            "MedlineCitation/MeshHeadingList/MeshHeading/DescriptorName"
        )
        return [
            (n.get("UI"), n.get("MajorTopicYN") or None) for n in names if n.get("UI")
        ]

    def annotations(self, edition):
        if self.pmid is None:
            return []
        pmid = self.pmid
        return [
            (pmid, ui, flag, n)
            for ui, flag in self.headings
            for n in edition.nodes_of([ui])
        ]


def elements(data_dir):
    rows = sorted(table(data_dir, "citation_xml"), key=lambda row: row["element_id"])
    return [Element(**row) for row in rows]


def subtree_articles(xml_elements, edition):
    """Return the set of pmids under each descendant of A11."""
    pmids_by_node = defaultdict(set)
    for element in xml_elements:
        for pmid, _, _, node in element.annotations(edition):
            if node.startswith("A11."):
                pmids_by_node[node].add(pmid)
    return pmids_by_node


def article_descriptors(data_dir):
    """Return each article's in-vocabulary descriptors, unioned across its citation rows."""
    known_descriptors = {row["descriptor_ui"] for row in table(data_dir, "vocabulary")}
    descriptors_by_pmid = defaultdict(set)
    for row in table(data_dir, "citations"):
        row_descriptors = {
            heading["descriptor_ui"] for heading in row["headings"] or [] if heading
        }
        descriptors_by_pmid[row["pmid"]] |= row_descriptors & known_descriptors
    return dict(descriptors_by_pmid)


def area_under_roc(rows):
    positives = [row.score for row in rows if row.label]
    negatives = [row.score for row in rows if not row.label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
