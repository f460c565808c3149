"""Predict from its title and abstract whether an article belongs to a subtree.

Indexing takes months, and unindexed articles do not appear in the reports. A single pass computes
each word's weight of evidence for the subtree. A logistic regression on three per-article
aggregates of those weights then produces a calibrated probability.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, explode_outer, sqrt

from arbordex.functions import paths
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.models import training
from arbordex.operators.articles import collect_per_article
from arbordex.operators.joins import join_lookup
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

_PRIOR_WEIGHT = 1.0
_SUMMARIES = ["balance", "sharp_balance", "strongest"]
_HELD_OUT_SUMMARIES = [f"held_out_{name}" for name in _SUMMARIES]


def classify_articles(
    store: Store, citations: DataFrame, vocabulary: Vocabulary, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Write and return the `scores` table: (pmid, data_split, label, score) for every article."""
    in_subtree = paths.is_descendant(paths.position("tree_number"), root)
    memberships = vocabulary.lookup(
        vocabulary.lines.groupBy("descriptor_ui").agg(F.max(in_subtree))
    )
    split = training.data_split(col("label").isNull(), "unindexed").alias("data_split")
    articles = materialize(
        training.with_words(
            collect_per_article(
                citations, memberships, "memberships", training.TEXT_COLUMNS
            )
        )
        .withColumn("label", array_max("memberships"))
        .select("pmid", split, "label", "words")
    )
    features = materialize(_summarize_evidence(articles))
    weights = training.fit_logistic(
        features.filter(training.in_split("train")), _HELD_OUT_SUMMARIES
    )
    score = training.logistic_score(weights, _SUMMARIES).alias("score")
    scored = features.select("pmid", "data_split", "label", score)
    with store.commit() as commit:
        commit.replace("scores", scored)
        auc = training.area_under_roc(scored.filter(training.in_split("test")))
        training.report_metrics(store.spark, commit, area_under_roc=auc)
    return store.read("scores")


def subtree_classifier(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    location: str | None = None,
) -> DataFrame:
    """Score the text of each article in `data_dir` for membership in the `root` subtree."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, location, "subtree-classifier")
    return classify_articles(store, tables.citations, tables.vocabulary, root)


def _summarize_evidence(articles: DataFrame) -> DataFrame:
    is_training = training.in_split("train")
    prior = training.smoothed_positive_rate(articles.filter(is_training))
    article_words = articles.withColumn("word", explode_outer("words")).drop("words")
    counts = materialize(
        training.count_labels(article_words.filter(is_training), "word")
    )
    woe = training.weight_of_evidence(
        col("positives"), col("negatives"), prior, _PRIOR_WEIGHT
    )
    leave_one_out_woe = training.leave_one_out_evidence(prior, _PRIOR_WEIGHT)
    return (
        join_lookup(article_words, counts, ["word"], "left")
        .withColumns({"full": woe, "held_out": leave_one_out_woe})
        .groupBy("pmid", "data_split", "label")
        .agg(
            *_build_summary_columns("full", _SUMMARIES),
            *_build_summary_columns("held_out", _HELD_OUT_SUMMARIES),
        )
    )


def _build_summary_columns(woe_col: str, names: list[str]) -> list[Column]:
    length_norm = sqrt(count("*"))
    signed_square = col(woe_col) * F.abs(woe_col)
    summaries = [
        F.sum(woe_col) / length_norm,
        F.sum(signed_square) / length_norm,
        F.max(woe_col),
    ]
    return [summary.alias(name) for summary, name in zip(summaries, names, strict=True)]
