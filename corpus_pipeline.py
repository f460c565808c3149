"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that fits on and transforms only its own input.
Its output is materialized as Parquet in the shared directory and read back by the next stage, so
losing an executor recomputes at most part of one stage. All stages but the last preserve their
input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from arbordex.llm import queries
from arbordex.llm.jaccard_join import drop_near_duplicates
from arbordex.llm.language_id import fit_language_model, filter_identified_documents
from arbordex.llm.mixing import sample_mixture
from arbordex.llm.packing import pack_documents
from arbordex.llm.secret_ledger import REDACTION
from arbordex.llm.tokenizing import resolve_tokenizer_path
from arbordex.session import session_builder
from arbordex.storage.workspace import materialize_step


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill in null `lang` values.

    Documents whose text is null or contains no letters are dropped.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of exact and near duplicates.

    Rows are also deduplicated by doc_id, and rows with a null doc_id are dropped.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    redacted = queries.open_secret_ledger(spark).redact(docs, ["doc_id"])
    redacted_length = when(col("text").contains(REDACTION), length("text"))
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count, flattening the source, language and topic mix.

    A null source or language is treated as its own category.
    """
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    pieces = pack_documents(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    with session_builder("corpus pipeline").getOrCreate() as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
