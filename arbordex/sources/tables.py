"""Input tables read from a folder of NAME.parquet files or a store populated by the load jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arbordex import schemas
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.vocabulary_csv import accepted_lines, parse_lines
from arbordex.storage import filesystem
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the input tables in `folder`. Only accessed tables need to exist."""

    spark: SparkSession
    folder: str

    @property
    def citations(self) -> DataFrame:
        """The parsed catalogue, one row per source record."""
        return self._read("citations", schemas.CITATIONS)

    @property
    def updates(self) -> DataFrame:
        """Revisions and deletions received after the catalogue, one row per message."""
        return self._read("citation_updates", schemas.UPDATES)

    @property
    def links(self) -> DataFrame:
        """References from one article to another."""
        return self._read("citation_links", schemas.LINKS)

    @property
    def elements(self) -> DataFrame:
        """Raw XML, one row per top-level element."""
        return self._read("citation_xml", schemas.ELEMENTS)

    @property
    def archive(self) -> DataFrame:
        """Annotations from previous runs."""
        return self._read("annotation_archive", schemas.ANNOTATIONS)

    @property
    def searches(self) -> DataFrame:
        """Saved Boolean searches over nodes."""
        return self._read("subject_searches", schemas.SEARCHES)

    @property
    def vocabulary_lines(self) -> DataFrame:
        """Raw input for the next vocabulary edition, one row per CSV line."""
        return self._read("vocabulary_lines", schemas.VOCABULARY_LINES)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The current vocabulary edition."""
        return Vocabulary(self._read("vocabulary", schemas.VOCABULARY))

    @cached_property
    def next_vocabulary(self) -> Vocabulary:
        """The next vocabulary edition, built from its valid lines."""
        return Vocabulary(
            accepted_lines(materialize(parse_lines(self.vocabulary_lines)))
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        store = Store(self.spark, str(self.folder))
        if store.parts(table_name):
            return store.read(table_name, schema)
        path = filesystem.join_path(store.location, f"{table_name}.parquet")
        return self.spark.read.schema(schema).parquet(path)
