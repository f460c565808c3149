"""The XML reader's two `mapInArrow` steps, which can be chained without a JVM round trip."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa

from arbordex.sources.xml_framing import frame_elements
from arbordex.sources.xml_records import parse_element

# Records, books and deletion notices all contain this delimiter, so fragments stay small.
PIECE_SEPARATOR = b"<PMID"

_ELEMENTS_PER_BATCH = 1000

Batches = Iterator[pa.RecordBatch]


def frame(batches: Batches, record_tag: str) -> Batches:
    """Reassemble (file URL, fragment) rows, given in read order, into top-level XML elements."""
    for url, group in groupby(_iter_joined_pieces(batches), key=itemgetter(0)):
        file_name = unquote(url.rpartition("/")[2])
        blocks = (
            PIECE_SEPARATOR + block if i else block
            for i, (_, block) in enumerate(group)
        )
        elements = enumerate(frame_elements(blocks, record_tag), 1)
        while chunk := list(islice(elements, _ELEMENTS_PER_BATCH)):
            numbers, texts = zip(*chunk)
            names = [file_name] * len(chunk)
            yield pa.record_batch(
                {"file_name": names, "element_no": numbers, "xml_text": texts}
            )


def parse(
    batches: Batches, record_tag: str, fields: Sequence[str], parsed_type: pa.StructType
) -> Batches:
    """Replace the xml_text column of each batch with the parsed result columns."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ELEMENTS_PER_BATCH):
            chunk = batch.slice(start, _ELEMENTS_PER_BATCH)
            texts, passthrough = chunk["xml_text"].to_pylist(), chunk.drop_columns(
                "xml_text"
            )
            results = [parse_element(xml, record_tag, fields) for xml in texts]
            yield pa.record_batch(
                [*passthrough.columns, *pa.array(results, parsed_type).flatten()],
                names=[
                    *passthrough.column_names,
                    *(field.name for field in parsed_type),
                ],
            )


def _iter_joined_pieces(batches: Batches) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ELEMENTS_PER_BATCH):
            rows = zip(*batch.slice(start, _ELEMENTS_PER_BATCH).to_pydict().values())
            for url, group in groupby(rows, key=itemgetter(0)):
                yield url, PIECE_SEPARATOR.join(map(itemgetter(1), group))
