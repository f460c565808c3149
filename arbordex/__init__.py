"""Spark jobs and analyses for literature that is indexed with a subject hierarchy."""

from arbordex.operators.annotations import annotate
from arbordex.operators.reports import citation_report, subtree_report
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.annotation_csv import read_annotations, write_annotations
from arbordex.sources.citation_xml import read_citations
from arbordex.sources.report_csv import read_reports, write_report
from arbordex.sources.tables import Tables
from arbordex.sources.vocabulary_csv import read_vocabulary

__all__ = [
    "Tables",
    "Vocabulary",
    "annotate",
    "citation_report",
    "read_annotations",
    "read_citations",
    "read_reports",
    "read_vocabulary",
    "subtree_report",
    "write_annotations",
    "write_report",
]
