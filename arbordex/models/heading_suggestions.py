"""Suggest descriptors for articles that have not been indexed yet.

The model is a table of cues: word-to-descriptor association rules, scored by how often training
articles containing the word have the descriptor. An article's score for a descriptor is the highest
score among its matching rules. The most frequent descriptors score at least their base rate, so
even an article without text gets a full list of suggestions.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    size,
)

from arbordex.models import training
from arbordex.operators.articles import collect_article_subjects
from arbordex.operators.baskets import Baskets
from arbordex.operators.joins import join_lookup
from arbordex.operators.pairs import explode_pairs_between
from arbordex.operators.ranking import top_per_group
from arbordex.operators.vocabulary import Vocabulary
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

DEFAULT_NUM_SUGGESTIONS = 5
MIN_CUE_STRENGTH = 0.1
MIN_CUE_LIFT = 1.2


def suggest_headings(
    store: Store,
    citations: DataFrame,
    vocabulary: Vocabulary,
    limit: int = DEFAULT_NUM_SUGGESTIONS,
    min_strength: float = MIN_CUE_STRENGTH,
    min_lift: float = MIN_CUE_LIFT,
) -> DataFrame:
    """Write and return the `suggestions` table, with `limit` rows per test or unindexed article.

    Rules are learned from all words in all training articles. A rule is kept if its confidence is
    at least `min_strength` and its lift over the descriptor's base rate exceeds `min_lift`.
    """
    split = training.data_split(size("descriptors") == 0, "unindexed")
    subjects = collect_article_subjects(
        citations, vocabulary, attributes=training.TEXT_COLUMNS
    )
    articles = materialize(
        training.with_words(subjects).withColumn("data_split", split)
    )
    baskets = Baskets(articles.filter(training.in_split("train")), vocabulary)
    most_common = baskets.descriptor_counts.orderBy(
        desc("articles"), "descriptor_ui"
    ).take(limit)

    targets = articles.filter(~training.in_split("train"))
    article_keys = ["pmid", "data_split"]
    article_words = targets.select(*article_keys, explode("words").alias("word"))
    rules = materialize(_learn_cues(baskets, min_strength, min_lift))
    matches = join_lookup(article_words, rules, ["word"]).drop("word")
    base_rates = map_from_arrays(
        lit([row.descriptor_ui for row in most_common]).cast("array<string>"),
        lit([row.articles / baskets.total for row in most_common]).cast(
            "array<double>"
        ),
    )
    scores = (
        matches.unionByName(
            targets.select(
                *article_keys, explode(base_rates).alias("descriptor_ui", "score")
            )
        )
        .repartition("pmid")
        .groupBy(*article_keys, "descriptor_ui")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_per_group(scores, ["pmid"], [desc("score"), "descriptor_ui"], limit)
    top_k = materialize(
        top_k.select("pmid", "place", "data_split", "descriptor_ui", "score")
    )
    with store.commit() as commit:
        commit.replace("suggestions", top_k)
        metrics = _compute_hit_rates(
            top_k, articles.filter(training.in_split("test")), most_common
        )
        training.report_metrics(store.spark, commit, **metrics)
    return store.read("suggestions")


def heading_suggestions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    min_strength: float = MIN_CUE_STRENGTH,
    min_lift: float = MIN_CUE_LIFT,
) -> DataFrame:
    """Suggest five descriptors for each test or unindexed article in `data_dir`."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, location, "suggestions")
    thresholds = {"min_strength": min_strength, "min_lift": min_lift}
    return suggest_headings(store, tables.citations, tables.vocabulary, **thresholds)


def _learn_cues(baskets: Baskets, min_strength: float, min_lift: float) -> DataFrame:
    """Return association rules as (word, descriptor_ui, score) rows.

    The score is a discounted confidence estimate that penalizes rare words the most.
    """
    word_counts = materialize(
        baskets.articles.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("uses"))
    )
    articles = baskets.articles.select("words", "descriptors")
    base_rate = col("articles") / max(baskets.total, 1)
    return (
        explode_pairs_between(
            articles.toDF("word", "descriptor_ui"), "word", "descriptor_ui"
        )
        .groupBy("word", "descriptor_ui")
        .agg(count("*").alias("together"))
        .join(word_counts, "word")
        .withColumn("score", (col("together") - 0.5) / (col("uses") + 1))
        .filter(col("score") >= min_strength)
        .join(baskets.vocabulary.lookup(baskets.descriptor_counts), "descriptor_ui")
        .filter(col("score") > min_lift * base_rate)
        .select("word", "descriptor_ui", "score")
    )


def _compute_hit_rates(
    suggestions: DataFrame, test_df: DataFrame, most_common: list[Row]
) -> dict:
    """Return the fraction of correct suggestions for the model and for a popularity baseline."""
    baseline = lit([row.descriptor_ui for row in most_common]).cast("array<string>")
    predictions = {
        "hit_rate": col("descriptor_ui"),
        "baseline_hit_rate": element_at(baseline, col("place")),
    }
    hit_rates = (
        avg(array_contains("descriptors", prediction).cast("int")).alias(name)
        for name, prediction in predictions.items()
    )
    return suggestions.join(test_df, "pmid").agg(*hit_rates).first().asDict()
