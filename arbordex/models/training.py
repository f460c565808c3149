"""Shared model utilities for feature preparation, train/test splits, calibration and scoring."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    when,
)

from arbordex.functions.text import words
from arbordex.storage.store import Commit

log = logging.getLogger(__name__)

TEST_SPLIT_MODULUS = 5
TEXT_COLUMNS = ["title", "abstract_text"]


def data_split(is_unlabelled: Column, unlabelled_name: str) -> Column:
    """Assign 'train' or 'test' deterministically by pmid; unlabelled rows get `unlabelled_name`."""
    is_test = col("pmid") % TEST_SPLIT_MODULUS == 0
    return when(is_unlabelled, unlabelled_name).when(is_test, "test").otherwise("train")


def in_split(name: str) -> Column:
    """Return a predicate that matches rows whose data_split is `name`."""
    return col("data_split") == name


def with_words(articles: DataFrame) -> DataFrame:
    """Replace TEXT_COLUMNS with a `words` column of their distinct tokens."""
    return articles.withColumn("words", words(*TEXT_COLUMNS)).drop(*TEXT_COLUMNS)


def smoothed_positive_rate(labelled: DataFrame) -> float:
    """Return the positive label rate, smoothed away from 0 and 1 to keep its log odds finite."""
    positives, n_rows = labelled.agg(count_if("label"), count("*")).first()
    return (positives + 0.5) / (n_rows + 1)


def weight_of_evidence(
    positives: Column, negatives: Column, prior: float, prior_weight: float
) -> Column:
    """Return the log-odds shift from the prior given label counts, or 0 with no observations."""
    positive_factor = 1 + coalesce(positives, lit(0)) / (prior_weight * prior)
    negative_factor = 1 + coalesce(negatives, lit(0)) / (prior_weight * (1 - prior))
    return F.log(positive_factor / negative_factor)


def leave_one_out_evidence(prior: float, prior_weight: float) -> Column:
    """Return `weight_of_evidence` with each training row's own label excluded from the counts.

    This avoids target leakage: the model sees training rows the same way it will see new rows.
    """
    own_positive = (in_split("train") & col("label")).cast("int")
    own_negative = (in_split("train") & ~col("label")).cast("int")
    positives = col("positives") - own_positive
    negatives = col("negatives") - own_negative
    return weight_of_evidence(positives, negatives, prior, prior_weight)


def count_labels(train_df: DataFrame, key: str) -> DataFrame:
    """Count the `positives` and `negatives` for each value of `key`."""
    return train_df.groupBy(key).agg(
        count_if("label").alias("positives"), count_if(~col("label")).alias("negatives")
    )


def fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> list[float]:
    """Fit a logistic regression for `label` and return [intercept, *coefficients]."""
    if train_df.select("label").distinct().count() < 2:
        positive_rate = smoothed_positive_rate(train_df)
        return [
            math.log(positive_rate / (1 - positive_rate)),
            *(0.0 for _ in feature_cols),
        ]
    vectors = array_to_vector(array(*feature_cols).cast("array<double>")).alias(
        "features"
    )
    examples = train_df.select(vectors, col("label").cast("double"))
    model = LogisticRegression(maxIter=25, regParam=0.001, tol=1e-5).fit(examples)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def logistic_score(weights: Sequence[float], feature_cols: Sequence[str]) -> Column:
    """Return each row's predicted probability, using the weights from `fit_logistic`."""
    intercept, *coefficients = weights
    terms = (
        col(name) * weight
        for name, weight in zip(feature_cols, coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of `score` against `label`, or None if either class is missing."""
    if scored.select("label").distinct().count() < 2:
        return None
    examples = scored.select("score", col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(examples)


def report_metrics(
    spark: SparkSession, commit: Commit, **metrics: float | None
) -> None:
    """Log a model's test metrics and write them to the `quality` table."""
    log.info("quality on the test split: %s", metrics)
    metric_map = create_map(
        *(lit(part) for metric in metrics.items() for part in metric)
    )
    metric_cols = explode(metric_map.cast("map<string, double>")).alias(
        "measure", "value"
    )
    commit.replace("quality", spark.range(1, numPartitions=1).select(metric_cols))
