"""Classify an XML element and extract its fields. Runs on executors, one Arrow batch at a time.

Spark's `from_xml` is not precise enough: it accepts text after the end tag, matches tags
case-insensitively, drops the text before a comment, and cannot distinguish inline markup from
escaped brackets.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from arbordex import schemas
from arbordex.sources.xml_framing import DELETION_TAG

WHITE_SPACE = " \t\r\n"

_ARTICLE_ID = re.compile(r"[0-9]{1,18}")
_SMALL_NUMBER = re.compile(r"[0-9]{1,9}")


def parse_tree(xml: bytes) -> Element | None:
    """Parse XML into a tree, or return None if malformed. Tag names keep namespace prefixes."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("UTF-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _text(element: Element | None) -> str | None:
    return (
        None
        if element is None
        else "".join(element.itertext()).strip(WHITE_SPACE) or None
    )


def _parse_int(text: str | None, pattern: re.Pattern[str]) -> int | None:
    match = pattern.fullmatch((text or "").strip(WHITE_SPACE))
    return int(match[0]) if match else None


def _parse_id_and_flag(name: Element | None) -> tuple[str | None, str | None]:
    if name is None:
        return None, None
    return name.get("UI") or None, name.get("MajorTopicYN") or None


def _parse_headings(citation: Element) -> list[tuple] | None:
    heading_list = citation.find("MeshHeadingList")
    if heading_list is None:
        return None
    return [
        (
            *_parse_id_and_flag(heading.find("DescriptorName")),
            [
                _parse_id_and_flag(qualifier)
                for qualifier in heading.findall("QualifierName")
            ],
        )
        for heading in heading_list.findall("MeshHeading")
    ]


def _parse_descriptors(citation: Element) -> list[tuple] | None:
    heading_list = citation.find("MeshHeadingList")
    if heading_list is None:
        return None
    names = (
        heading.find("DescriptorName")
        for heading in heading_list.findall("MeshHeading")
    )
    return list(map(_parse_id_and_flag, names))


def _parse_version(citation: Element) -> int | None:
    return _parse_int(citation.find("PMID").get("Version"), _SMALL_NUMBER)


def _parse_year(citation: Element) -> int | None:
    year = citation.find("Article/Journal/JournalIssue/PubDate/Year")
    return _parse_int(_text(year), _SMALL_NUMBER)


def _parse_abstract(citation: Element) -> str | None:
    sections = map(_text, citation.iterfind("Article/Abstract/AbstractText"))
    return " ".join(filter(None, sections)) or None


def _make_text_extractor(path: str) -> Callable[[Element], str | None]:
    return lambda citation: _text(citation.find(path))


class Field(NamedTuple):
    """A record column: its name, Spark type, and extractor for the MedlineCitation element."""

    name: str
    kind: str
    read: Callable[[Element], object]


ALL_FIELDS = (
    Field("pmid_version", "int", _parse_version),
    Field("journal_id", "string", _make_text_extractor("Article/Journal/JournalID")),
    Field("pub_year", "int", _parse_year),
    Field("lang", "string", _make_text_extractor("Article/Language")),
    Field("title", "string", _make_text_extractor("Article/ArticleTitle")),
    Field("abstract_text", "string", _parse_abstract),
    Field("headings", schemas.HEADINGS, _parse_headings),
)
# Annotation only needs each heading's descriptor and major-topic flag, not its qualifiers.
HEADING_FIELDS = (Field("headings", schemas.PLAIN_HEADINGS, _parse_descriptors),)


def parsed_schema(fields: Sequence[Field]) -> str:
    """Return the DDL schema for the output of `parse_element`."""
    fields_ddl = "".join(f"{field.name} {field.kind}, " for field in fields)
    return f"status string, pmid bigint, {fields_ddl}deleted_pmids array<bigint>, xml_text string"


def parse_element(xml: bytes, record_tag: str, fields: Sequence[Field]) -> dict:
    """Return an element's status with its record fields, deleted pmids or, if invalid, raw XML."""

    def make_error_result(status: str) -> dict:
        return {"status": status, "xml_text": xml.decode(errors="replace")}

    root = parse_tree(xml)
    if root is None:
        return make_error_result("malformed")
    if root.tag == DELETION_TAG:
        pmids = (
            _parse_int(_text(entry), _ARTICLE_ID) for entry in root.findall("PMID")
        )
        return {
            "status": "deletion",
            "deleted_pmids": [n for n in pmids if n is not None],
        }
    if root.tag != record_tag:
        return {"status": "other"}
    citation = root.find("MedlineCitation")
    if citation is None or (id_element := citation.find("PMID")) is None:
        return make_error_result("missing_id")
    if (pmid := _parse_int(_text(id_element), _ARTICLE_ID)) is None:
        return make_error_result("bad_id")
    record = {field.name: field.read(citation) for field in fields}
    headings = (
        record["headings"] if "headings" in record else _parse_descriptors(citation)
    )
    is_indexed = any(descriptor_ui for descriptor_ui, *_ in headings or ())
    return {"status": "ok" if is_indexed else "no_headings", "pmid": pmid, **record}
