"""Queries that run the operators on a data directory with production settings and compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from arbordex.llm import packing, quality
from arbordex.llm.jaccard_join import JaccardJoin
from arbordex.llm.language_id import fit_language_model
from arbordex.llm.mixing import compute_sampling_decisions
from arbordex.llm.neighbours import HammingIndex
from arbordex.llm.perspectives import render_examples, rotate_perspectives
from arbordex.llm.secret_ledger import SecretLedger
from arbordex.llm.secret_rules import BASE_RULES
from arbordex.llm.token_output import read_token_files, write_token_files
from arbordex.llm.tokenizing import resolve_tokenizer_path
from arbordex.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from arbordex.storage import filesystem
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize, scratch_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
STREAM_END_ID = 0
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
QUERY_ID_STEP = 50
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(filesystem.join_path(str(data_dir), f"{name}.parquet"))


def open_secret_ledger(
    spark: SparkSession, location: str | None = None
) -> SecretLedger:
    """Open the ledger at `location`, or an empty temporary one scoped to the Spark application."""
    return SecretLedger(Store(spark, location or scratch_location(spark)))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with text, token IDs and loss masks."""
    perspectives = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return render_examples(perspectives, resolve_tokenizer_path(BYTE_TOKENIZER))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling probabilities that rebalance sources, languages and topics."""
    return compute_sampling_decisions(read_table(spark, data_dir, "documents")).drop(
        "draw"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (five-word shingle Jaccard >= 0.8)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose vec_id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return HammingIndex.build(embeddings, k=5).search(queries)


def token_planes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the corpus as token plane files and return each document's position and checksum."""
    location = location or scratch_location(spark)
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, location, resolve_tokenizer_path(BYTE_TOKENIZER), STREAM_END_ID
    )
    stored_df = read_token_files(spark, location)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def centroid_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on about 75% of the documents and run it on all of them."""
    documents = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 4
    is_held_out = fold.eqNullSafe(2)
    model = fit_language_model(documents.filter(~is_held_out))
    prediction = model.predict(col("text")).alias("found")
    predictions = documents.select("doc_id", is_held_out.alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count and locate secrets in each document, using the ledger at `location` or a new one."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    documents = read_table(spark, data_dir, "documents")
    report = open_secret_ledger(spark, location).report(documents, ["doc_id"])
    return report.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def boosted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those that pass both the base rules and the quality model."""
    statistics = materialize(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    forest = quality.fit_quality_model(
        statistics, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(statistics, forest).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = packing.split_into_pieces(
        documents, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksums, SEQUENCE_TOKENS, packing.compute_group_count(documents)
    )
