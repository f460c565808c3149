"""Tags articles, indexed or not, with the descriptors mentioned in their titles and abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_set,
    count_if,
    explode,
    posexplode,
    size,
)

from arbordex.functions.text import tokenize_words
from arbordex.operators.articles import collect_article_subjects
from arbordex.operators.joins import join_lookup
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize


def tag_mentions(
    store: Store, citations_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count descriptor mentions in each article's latest text, then publish and return `mentions`.

    All of a descriptor's names are matched token by token, ignoring case and separators. Nested and
    overlapping matches count. `is_heading` indicates whether an indexer also assigned the
    descriptor to the article, so rows where it is false are possible indexing omissions.
    """
    names_df = vocabulary.lines.select(
        "descriptor_ui", tokenize_words("descriptor_name").alias("term")
    )
    terms_df = materialize(names_df.distinct()).filter(size("term") > 0)
    subjects_df = collect_article_subjects(
        citations_df, vocabulary, attributes=["title", "abstract_text"]
    )
    tokenized_texts = array(
        tokenize_words("title"), tokenize_words("abstract_text")
    ).alias("texts")
    articles_df = materialize(
        subjects_df.select("pmid", "descriptors", tokenized_texts)
    )

    texts_df = articles_df.select("pmid", posexplode("texts").alias("text_no", "words"))
    counts_df = (
        _find_term_occurrences(texts_df, terms_df)
        .distinct()
        .groupBy("pmid", "descriptor_ui")
        .agg(
            count_if(col("text_no") == 0).alias("title_mentions"),
            count_if(col("text_no") == 1).alias("abstract_mentions"),
        )
    )
    is_heading = array_contains("descriptors", col("descriptor_ui")).alias("is_heading")
    mentions_df = counts_df.join(articles_df.drop("texts"), "pmid").select(
        *counts_df.columns, is_heading
    )
    return store.publish("mentions", mentions_df)


def descriptor_mentions_job(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run `tag_mentions` on the catalogue in a table directory."""
    tables = Tables(spark, data_dir)
    return tag_mentions(
        Store.at(spark, location, "mentions"), tables.citations, tables.vocabulary
    )


def _find_term_occurrences(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return (pmid, text_no, word_no, descriptor_ui) for the start of each term match.

    At each token, n-grams are generated only for the lengths of terms starting with that token.
    Most tokens start no term and are pruned.
    """
    max_term_length = terms_df.agg(F.max(size("term"))).first()[0] or 1
    first_token_index = terms_df.groupBy(col("term")[0].alias("word"))
    first_token_index = first_token_index.agg(
        collect_set(size("term")).alias("lengths")
    )
    lookahead = F.slice("words", col("word_no") + 1, max_term_length).alias("following")
    position_columns = ["pmid", "text_no", "word_no"]
    tokens_df = texts_df.select("*", posexplode("words").alias("word_no", "word"))
    ngrams_df = (
        join_lookup(
            tokens_df.select(*position_columns, "word", lookahead),
            first_token_index,
            ["word"],
        )
        .withColumn("length", explode("lengths"))
        .select(
            *position_columns,
            array_join(F.slice("following", 1, col("length")), " ").alias("phrase")
        )
    )
    phrase_lookup_df = terms_df.select(
        array_join("term", " ").alias("phrase"), "descriptor_ui"
    )
    return join_lookup(ngrams_df, phrase_lookup_df, ["phrase"]).drop("phrase")
