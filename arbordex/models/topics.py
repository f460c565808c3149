"""Model overlapping research topics with latent Dirichlet allocation on article descriptor sets."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
)

from arbordex.models.lda import TopicModel
from arbordex.operators.baskets import Baskets
from arbordex.operators.joins import broadcast_if_small
from arbordex.operators.ranking import top_per_group
from arbordex.operators.vocabulary import Vocabulary
from arbordex.session import task_count
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

DEFAULT_NUM_TOPICS = 20
DEFAULT_NUM_PASSES = 10

_DESCRIPTORS_PER_LABEL = 5
_MIXTURES_SCHEMA = "pmid bigint, mixture array<double>"
_TOPIC_DESCRIPTORS_SCHEMA = "topic_no int, descriptor_ui string, weight double"


def fit_topics(
    store: Store,
    citations: DataFrame,
    vocabulary: Vocabulary,
    topics: int = DEFAULT_NUM_TOPICS,
    passes: int = DEFAULT_NUM_PASSES,
) -> None:
    """Fit LDA and write `mixtures` (article topic distributions) and `topics` (descriptor weights).

    Each pass uses a sample the size of the full catalogue, however large that is.
    """
    baskets = Baskets.of(citations, vocabulary)
    if baskets.total == 0:
        return
    vectorizer = CountVectorizer(inputCol="descriptors", outputCol="features")
    vectorizer = vectorizer.setVocabSize(baskets.descriptor_counts.count()).fit(
        baskets.articles
    )
    repartitioned = baskets.articles.repartition(task_count(store.spark), "pmid")
    vectors = materialize(
        vectorizer.transform(repartitioned).select("pmid", "features")
    )
    docs = vectors.select("pmid", unwrap_udt("features")["indices"].alias("terms"))
    model = TopicModel.fit(docs, len(vectorizer.vocabulary), topics, passes)
    with store.commit() as commit:
        commit.replace("mixtures", model.mixtures(docs))
        commit.replace(
            "topics",
            _build_descriptor_weights(store.spark, model, vectorizer.vocabulary),
        )


def get_article_topics(store: Store) -> DataFrame:
    """Return each article's mixture and dominant topic, with its share and top descriptors."""
    weights = store.read("topics", _TOPIC_DESCRIPTORS_SCHEMA)
    # Scale by the topic's share of the descriptor's total weight; otherwise the most frequent
    # descriptors would dominate every label.
    relevance = col("weight") ** 2 / F.sum("weight").over(
        Window.partitionBy("descriptor_ui")
    )
    top_terms = top_per_group(
        weights.withColumn("relevance", relevance),
        ["topic_no"],
        [desc("relevance"), "descriptor_ui"],
        _DESCRIPTORS_PER_LABEL,
    )
    ranked = sort_array(collect_list(struct("place", "descriptor_ui")))["descriptor_ui"]
    labels = top_terms.groupBy("topic_no").agg(
        array_join(ranked, " ").alias("topic_descriptors")
    )
    return (
        store.read("mixtures", _MIXTURES_SCHEMA)
        .withColumn("topic_share", array_max("mixture"))
        .withColumn(
            "topic_no", (array_position("mixture", col("topic_share")) - 1).cast("int")
        )
        .join(broadcast_if_small(materialize(labels)), "topic_no")
        .select("pmid", "topic_no", "topic_share", "topic_descriptors", "mixture")
    )


def heading_topic_model(
    spark: SparkSession,
    data_dir: str,
    topics: int = DEFAULT_NUM_TOPICS,
    passes: int = DEFAULT_NUM_PASSES,
    location: str | None = None,
) -> DataFrame:
    """Fit a topic model on the catalogue in `data_dir` and return each article's topic mixture."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, location, "topics")
    fit_topics(store, tables.citations, tables.vocabulary, topics, passes)
    return get_article_topics(store)


def _build_descriptor_weights(
    spark: SparkSession, model: TopicModel, descriptors: list[str]
) -> DataFrame:
    """Return the descriptor-by-topic matrix in long format, normalized to sum to 1 per topic."""
    counts = model.term_counts
    table = pa.table(
        {"descriptor_ui": descriptors, "weights": list(counts / counts.sum(axis=0))}
    )
    weights = spark.createDataFrame(table)
    return weights.select(
        "descriptor_ui", posexplode("weights").alias("topic_no", "weight")
    )
