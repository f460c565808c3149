"""Tests for reading citation XML. All records, valid or deliberately malformed, are synthetic."""

import random
import re
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from arbordex.jobs import load
from arbordex.sources import backlog, citation_xml
from arbordex.sources.xml_framing import frame_elements
from arbordex.sources.xml_records import parse_element
from tests import brute_force
from tests.helpers import (
    collect_multiset,
    physical_plan,
    record_xml,
    settings,
    write_delivery,
    write_gzip,
)

WELL_FORMED_ELEMENTS = [
    record_xml(1, "D1"),
    record_xml(2, inside=f"<!-- {record_xml(90)} {record_xml(91)} -->"),
    record_xml(3, inside=f"<Note><![CDATA[{record_xml(92)} <!-- ]]></Note>"),
    record_xml(4, inside="<?note <ArticleRecord> ?><Note>a --> b, why? ?> no!</Note>"),
    record_xml(
        5, inside="<ArticleRecordId kind='>'>5</ArticleRecordId><DeleteCitation/>"
    ),
    record_xml(6).replace("<ArticleRecord>", '<ArticleRecord\n  note="a/>b" >'),
    record_xml(7, inside=f"<Cited>{record_xml(93)}{record_xml(94)}</Cited>"),
    "<ArticleRecord/>",
    "<DeleteCitation><PMID>1</PMID></DeleteCitation>",
    "<BookRecord><PMID>8</PMID></BookRecord>",
]
ELEMENTS_WITH_EMBEDDED_MARKUP = [
    record_xml(10, inside=f"<!-- {9 * '<ArticleRecord>'} -->"),
    record_xml(11, inside=f"<!-- {300 * record_xml(95)} -->"),
    record_xml(12, inside=f"<Note><![CDATA[{300 * '<ArticleRecord>'}]]></Note>"),
    record_xml(13).replace(
        "</MedlineCitation>", "</MedlineCitation><!-- <ArticleRecord> -->"
    ),
    record_xml(
        14, inside="<!-- an <ArticleRecord> has a <PMID>; </ArticleRecordSet> -->"
    ),
    record_xml(15, inside="<!-- </ArticleRecord> -->"),
]
EMBEDDED_MARKUP = f"<!-- {record_xml(96)} {WELL_FORMED_ELEMENTS[8]} --><N><![CDATA[{record_xml(97)}]]></N>"
MALFORMED_ELEMENTS = [
    record_xml(20, inside=f"&{EMBEDDED_MARKUP}"),
    record_xml(21, inside=f"{EMBEDDED_MARKUP}<Open>"),
    record_xml(22, inside=f"<Open>{EMBEDDED_MARKUP}<!-- {9 * '<ArticleRecord>'} -->"),
    record_xml(23, inside=f"&<Cited>{record_xml(98)}{WELL_FORMED_ELEMENTS[8]}</Cited>"),
    record_xml(24, inside=EMBEDDED_MARKUP).rpartition("<MeshHeadingList>")[0],
    record_xml(25).removesuffix("\n</ArticleRecord>"),
    record_xml(26)[:50],
    "<ArticleRecord><MedlineCitation><!-- cut",
    "<ArticleRecord><MedlineCitation><Note><![CDATA[cut",
    "<DeleteCitation><PMID>2</PMID>",
]


def frame_xml(*elements):
    content = "\n".join(["<?xml version='1.0'?>", "<ArticleRecordSet>", *elements])
    blocks = re.split(b"(?=<PMID)", f"{content}\n</ArticleRecordSet>\n".encode())
    return [element.decode() for element in frame_elements(blocks, "ArticleRecord")]


def parse_xml(xml):
    return parse_element(xml.encode(), "ArticleRecord", citation_xml.ALL_FIELDS)


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(WELL_FORMED_ELEMENTS), max_size=6))
def test_framing_preserves_well_formed_elements(elements):
    assert frame_xml(*elements) == elements


@pytest.mark.parametrize(
    "section", ["<!-- a -->", "<N><![CDATA[a]]></N>", "<?a b?>", "<N a='b'/>"]
)
def test_truncation_at_any_offset_does_not_affect_other_elements(section):
    record = record_xml(50, "D1", inside=section)
    for next_element in (record, WELL_FORMED_ELEMENTS[3], WELL_FORMED_ELEMENTS[8]):
        following = [next_element, *WELL_FORMED_ELEMENTS]
        for length in range(1, len(record)):
            actual = frame_xml(WELL_FORMED_ELEMENTS[0], record[:length], *following)
            assert actual == [
                WELL_FORMED_ELEMENTS[0],
                record[:length].rstrip(),
                *following,
            ]


@hypothesis_settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            WELL_FORMED_ELEMENTS + ELEMENTS_WITH_EMBEDDED_MARKUP + MALFORMED_ELEMENTS
        )
    )
)
def test_framing_preserves_mixed_well_formed_and_malformed_elements(elements):
    assert frame_xml(*elements) == elements


def test_unknown_tag_is_framed_as_single_element():
    elements = [
        MALFORMED_ELEMENTS[0],
        f"<Other><Other/>{record_xml(1)}</Other>",
        record_xml(2),
    ]
    assert frame_xml(*elements) == elements


@pytest.mark.parametrize("cut_off", ["<ArticleRecord><![CDATA[", "<ArticleRecord>"])
def test_lookahead_to_eof_uses_bounded_memory(monkeypatch, cut_off):
    monkeypatch.setattr(backlog, "_MEMORY_BYTES", 1 << 20)
    block = (cut_off + record_xml(1, inside="x" * 20_000)).encode()
    tracemalloc.start()
    try:
        assert sum(1 for _ in frame_elements(1000 * [block], "ArticleRecord")) == 2000
        assert tracemalloc.get_traced_memory()[1] < 250 * len(block)
    finally:
        tracemalloc.stop()


def test_commented_out_records_are_ignored():
    assert frame_xml(f"<!-- {record_xml(1)}\n{record_xml(2)} -->", record_xml(3)) == [
        record_xml(3)
    ]


@pytest.mark.parametrize(
    ("xml", "status", "pmid"),
    [
        (record_xml(" 007\n", "D1"), "ok", 7),
        (record_xml("1<!-- 9 -->2<![CDATA[3]]>&#52;", "D1"), "ok", 1234),
        (record_xml("9" * 18, inside="<m:math/>"), "no_headings", 10**18 - 1),
        (record_xml(0, ""), "no_headings", 0),
        (record_xml("9" * 19), "bad_id", None),
        (record_xml("-1"), "bad_id", None),
        (record_xml("١٢"), "bad_id", None),
        (record_xml(""), "bad_id", None),
        (record_xml(1).replace("PMID", "pmid"), "missing_id", None),
        (
            "<ArticleRecord><Other><PMID>1</PMID></Other></ArticleRecord>",
            "missing_id",
            None,
        ),
        (record_xml(1, tag="articlerecord"), "other", None),
        ("<DeleteCitation/>", "deletion", None),
        (record_xml(1) + "text", "malformed", None),
        (record_xml(1) * 2, "malformed", None),
        (record_xml(1, inside="&nbsp;"), "malformed", None),
        ("", "malformed", None),
    ],
)
def test_parses_status_and_pmid(xml, status, pmid):
    parsed = parse_xml(xml)
    assert (parsed["status"], parsed.get("pmid")) == (status, pmid)


def test_parses_all_record_fields():
    parsed = parse_xml("""<ArticleRecord><MedlineCitation><PMID Version=" 2 ">1</PMID>
      <Article><Journal><JournalID> J 1 </JournalID>
        <JournalIssue><PubDate><Year>19x9</Year></PubDate></JournalIssue></Journal>
        <ArticleTitle>\tA <i>b</i><!-- c --> &lt;d&gt; &#233;&#160;</ArticleTitle>
        <Abstract><AbstractText>One.</AbstractText><AbstractText>Two.</AbstractText></Abstract>
      </Article>
      <MeshHeadingList><MeshHeading/><MeshHeading><DescriptorName MajorTopicYN='' UI=' D1'/>
        <QualifierName UI="Q1" MajorTopicYN="Y"/></MeshHeading></MeshHeadingList>
      </MedlineCitation></ArticleRecord>""")
    assert parsed == {
        "status": "ok",
        "pmid": 1,
        "pmid_version": 2,
        "journal_id": "J 1",
        "pub_year": None,
        "lang": None,
        "title": "A b <d> é\u00a0",
        "abstract_text": "One. Two.",
        "headings": [(None, None, []), (" D1", None, [("Q1", "Y")])],
    }


def test_invalid_records_do_not_affect_valid_records_in_same_file(spark, tmp_path):
    elements = [
        record_xml(1),
        record_xml(2, inside="<Open>"),
        record_xml(3)[:40],
        record_xml(4),
    ]
    write_delivery(tmp_path / "a b.xml.gz", *elements, record_xml("x"), record_xml(6))
    invalid_utf8 = record_xml(7, inside="é").encode("latin-1") + record_xml(8).encode()
    write_gzip(
        tmp_path / "c.xml.gz",
        b"\xef\xbb\xbf<Set>" + invalid_utf8 + b"</Set><!-- end -->",
    )
    write_delivery(tmp_path / "ignored.txt.gz", record_xml(9))
    parsed = citation_xml.read_deliveries(spark, str(tmp_path))
    assert set(collect_multiset(citation_xml.records(parsed), "pmid")) == {
        (1,),
        (4,),
        (6,),
        (8,),
    }
    assert set(
        collect_multiset(
            citation_xml.get_invalid_elements(parsed),
            "file_name",
            "element_no",
            "status",
        )
    ) == {
        ("a b.xml.gz", 2, "malformed"),
        ("a b.xml.gz", 3, "malformed"),
        ("a b.xml.gz", 5, "bad_id"),
        ("c.xml.gz", 1, "malformed"),
    }


def test_strict_reader_raises_on_invalid_record(spark, tmp_path):
    path = write_delivery(tmp_path / "a.xml.gz", record_xml(1), record_xml("x"))
    with pytest.raises(PySparkException, match="bad_id element 2 in a.xml.gz"):
        citation_xml.read_citations(spark, path).select("pmid").collect()


def test_record_tag_is_configurable(spark, tmp_path):
    content = f"<PaperSet>{record_xml(1, tag='Paper')}{record_xml(2)}</PaperSet>"
    path = write_gzip(tmp_path / "a.xml.gz", content)
    assert collect_multiset(
        citation_xml.read_citations(spark, path, "Paper"), "pmid"
    ) == {(1,): 1}


def test_file_without_records_is_read_in_chunks_and_logs_warning(
    spark, store, tmp_path, caplog
):
    path = write_delivery(
        tmp_path / "a.xml.gz", *500 * [WELL_FORMED_ELEMENTS[8], record_xml(1, tag="B")]
    )
    chunks = spark.read.text(path, lineSep=citation_xml.PIECE_SEPARATOR).collect()
    assert max(len(chunk.value) for chunk in chunks) < 200
    statuses = load.validate_elements(store, citation_xml.read_deliveries(spark, path))
    assert collect_multiset(statuses, "status") == {("deletion",): 500, ("other",): 500}
    assert "a.xml.gz has elements, but none with the record tag" in caplog.text


def test_skewed_input_is_repartitioned_for_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(citation_xml, "MIN_SPREAD_BYTES", 0)
    write_delivery(
        tmp_path / "large.xml.gz", *(record_xml(pmid) for pmid in range(2000))
    )
    write_delivery(tmp_path / "small.xml.gz", record_xml(2000))
    parsed = citation_xml.read_deliveries(spark, str(tmp_path))
    assert "Exchange" in physical_plan(parsed)
    assert collect_multiset(parsed, "pmid") == Counter((pmid,) for pmid in range(2001))


def test_uncompressed_file_preserves_record_order_across_splits(spark, tmp_path):
    rng = random.Random(0)
    comments = (f"<!-- {record_xml(999) * rng.randrange(4)} -->" for _ in range(300))
    records = "".join(
        record_xml(pmid, inside=comment) for pmid, comment in enumerate(comments)
    )
    (tmp_path / "plain.xml").write_text(
        f"<ArticleRecordSet>{records}</ArticleRecordSet>"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4001}):
        citations = citation_xml.read_citations(spark, str(tmp_path / "plain.xml"))
        rows = sorted(citations.select("element_no", "pmid").collect())
    assert [row.pmid for row in rows] == list(range(300))


@pytest.fixture(params=["awkward_dir", "larger_sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_validation_matches_brute_force(spark, folder):
    expected = [
        (e.element_id, e.file_name, e.status, e.pmid)
        for e in brute_force.elements(folder)
    ]
    assert collect_multiset(load.citation_xml_validation(spark, folder)) == Counter(
        expected
    )


def test_load_matches_brute_force(spark, folder):
    def summarize_record(record):
        year = record.text("Article/Journal/JournalIssue/PubDate/Year")
        return (
            record.file_name,
            record.pmid,
            int(record.tree.find("MedlineCitation/PMID").get("Version")),
            record.text("Article/Journal/JournalID") or None,
            int(year) if year else None,
            record.text("Article/ArticleTitle") or None,
            len(record.tree.findall("MedlineCitation/MeshHeadingList/MeshHeading")),
            " ".join(ui for ui, _ in record.headings) or None,
        )

    expected = Counter(
        summarize_record(e) for e in brute_force.elements(folder) if e.pmid is not None
    )
    assert collect_multiset(load.citation_xml_load(spark, folder)) == expected


def test_reconciled_report_matches_delivery_replay(spark, folder):
    elements = brute_force.elements(folder)
    edition = brute_force.Edition.read(folder, "vocabulary")
    live_records = {}
    for element in elements:
        if element.pmid is not None:
            live_records[element.pmid] = element
        elif element.status == "deletion":
            for pmid_element in element.tree.findall("PMID"):
                live_records.pop(int(pmid_element.text), None)
    live_articles = brute_force.subtree_articles(live_records.values(), edition)
    expected = Counter(
        (node, edition.names.get(node), len(pmids), len(live_articles[node]))
        for node, pmids in brute_force.subtree_articles(elements, edition).items()
    )
    assert collect_multiset(load.reconciled_xml_report(spark, folder)) == expected
