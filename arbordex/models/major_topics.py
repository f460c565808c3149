"""Predict which headings are an article's major topics, to impute missing flags.

The features are how often the descriptor is major in other articles, the word overlap between its
name and the title, and the numbers of qualifiers and headings. The model never sees the flags of
the article being scored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    log,
    log1p,
    size,
    when,
)

from arbordex.functions.text import words
from arbordex.models import training
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

_PRIOR_WEIGHT = 5.0
_FEATURES = ["descriptor_evidence", "name_in_title", "log_qualifiers", "log_headings"]


def score_major_topics(
    store: Store, citations: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Write and return the `scores` table, with one row per test or unflagged heading."""
    is_training = training.in_split("train")
    headings = materialize(_label_headings(citations, vocabulary))
    prior = training.smoothed_positive_rate(headings.filter(is_training))
    counts = training.count_labels(headings.filter(is_training), "descriptor_ui")
    features = materialize(
        headings.join(vocabulary.lookup(counts), "descriptor_ui", "left").withColumn(
            "descriptor_evidence", training.leave_one_out_evidence(prior, _PRIOR_WEIGHT)
        )
    )
    weights = training.fit_logistic(features.filter(is_training), _FEATURES)
    score = training.logistic_score(weights, _FEATURES).alias("score")
    targets = features.filter(~is_training)
    scored = targets.select("pmid", "descriptor_ui", "data_split", "label", score)
    with store.commit() as commit:
        commit.replace("scores", scored)
        auc = training.area_under_roc(scored.filter(training.in_split("test")))
        training.report_metrics(store.spark, commit, area_under_roc=auc)
    return store.read("scores")


def major_topic_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the major-topic probability of each test or unflagged heading in `data_dir`."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, location, "major-topics")
    return score_major_topics(store, tables.citations, tables.vocabulary)


def _label_headings(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a label and features for each article and known descriptor.

    The label is true if any flag is 'Y', otherwise false if any is 'N', otherwise null.
    """
    names = vocabulary.entries().select(
        "descriptor_ui", words("descriptor_name").alias("name")
    )
    flag = col("major_topic")
    overlap = size(array_intersect("title", "name")) / greatest(size("name"), lit(1))
    qualifier_count = coalesce(array_size("qualifiers"), lit(0))
    return (
        citations.select("pmid", words("title").alias("title"), "headings")
        .select("pmid", "title", inline("headings"))
        .join(vocabulary.lookup(names), "descriptor_ui")
        .groupBy("pmid", "descriptor_ui")
        .agg(
            bool_or(when(flag.isin("Y", "N"), flag == "Y")).alias("label"),
            F.max(overlap).alias("name_in_title"),
            log1p(F.max(qualifier_count)).alias("log_qualifiers"),
        )
        .withColumn("log_headings", log(count("*").over(Window.partitionBy("pmid"))))
        .withColumn(
            "data_split", training.data_split(col("label").isNull(), "unflagged")
        )
    )
