"""Input ingestion for jobs: quarantine invalid records and pass valid ones downstream."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources import citation_xml, vocabulary_csv
from arbordex.storage import filesystem
from arbordex.storage.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Intake:
    """Reads a job's input once, appending invalid records to Parquet tables under `quarantine`.

    In strict mode, invalid input also raises ValueError before the job writes any output.
    """

    spark: SparkSession
    quarantine: str
    strict: bool = False

    @classmethod
    def for_output(
        cls, spark: SparkSession, output: str, strict: bool = False
    ) -> "Intake":
        """Create an `Intake` that uses OUTPUT.quarantine as its quarantine directory."""
        return cls(spark, filesystem.with_suffix(output, "quarantine"), strict)

    def vocabulary(self, path: str) -> Vocabulary:
        """Load a vocabulary file, quarantining rejected lines."""
        lines_df = vocabulary_csv.read_lines(self.spark, path)
        parsed_df = materialize(vocabulary_csv.parse_lines(lines_df))
        self._set_aside("vocabulary_lines", vocabulary_csv.rejected_lines(parsed_df))
        if self.strict:
            vocabulary_csv.fail_on_rejected_lines(parsed_df)
        vocabulary = Vocabulary(vocabulary_csv.accepted_lines(parsed_df))
        log_descriptor_count(vocabulary, path)
        return vocabulary

    def citations(self, source: str, record_tag: str) -> DataFrame:
        """Read the IDs and headings of valid records from an XML file or directory."""
        parsed_df = materialize(
            citation_xml.read_deliveries(self.spark, source, record_tag)
        )
        self._set_aside("elements", citation_xml.get_invalid_elements(parsed_df))
        citation_xml.warn_on_files_without_records(parsed_df)
        if self.strict:
            citation_xml.fail_on_invalid_elements(parsed_df)
        return citation_xml.records(parsed_df)

    def _set_aside(self, table: str, invalid_df: DataFrame) -> None:
        invalid_df.hint("rebalance").write.parquet(
            filesystem.join_path(self.quarantine, table), "append"
        )


def log_descriptor_count(vocabulary: Vocabulary, path: str) -> None:
    """Log the number of descriptors loaded to help detect a truncated vocabulary file early."""
    log.info("loaded %d descriptors from %s", vocabulary.descriptors().count(), path)
