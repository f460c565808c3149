"""Dense descriptor embeddings: descriptors with similar co-occurrences get similar vectors.

The embeddings factorize the positive pointwise mutual information (PPMI) matrix of descriptors. The
catalogue is scanned only to build that matrix, so training cost scales with vocabulary size.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    zip_with,
)

from arbordex.operators.baskets import Baskets
from arbordex.operators.ranking import assign_codes
from arbordex.operators.subject_graph import add_reverse_edges
from arbordex.operators.vocabulary import Vocabulary
from arbordex.session import task_count_for
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize

DIMENSIONS = 32


def fit_embeddings(
    citations: DataFrame, vocabulary: Vocabulary, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the `articles` count and unit-norm `embedding` of descriptors with a positive PMI."""
    baskets = Baskets.of(citations, vocabulary)
    codes = assign_codes(baskets.descriptor_counts, ["descriptor_ui"])
    lift = col("articles") / col("articles_a") * baskets.total / col("articles_b")
    pairs = baskets.pair_counts(1).filter(lift > 1)
    for join_key, code_col in (("descriptor_a", "source"), ("descriptor_b", "target")):
        pairs = pairs.join(
            vocabulary.lookup(codes.drop("articles").toDF(join_key, code_col)), join_key
        )
    # PMI overestimates chance co-occurrences of rare descriptors, so weight it by support.
    rating = (log(lift) * log1p("articles")).alias("rating")
    matrix = materialize(add_reverse_edges(pairs.select("source", "target", rating)))
    if matrix.isEmpty():
        empty_embedding = array().cast("array<double>").alias("embedding")
        return codes.select("descriptor_ui", "articles", empty_embedding).limit(0)
    als = ALS(
        rank=dimensions,
        maxIter=8,
        implicitPrefs=True,
        userCol="source",
        itemCol="target",
        checkpointInterval=4,
        seed=0,
    ).setNumBlocks(task_count_for(matrix))
    factors = materialize(als.fit(matrix).userFactors.toDF("code", "factors"))
    factors = factors.withColumn("length", sqrt(_dot("factors", "factors"))).filter(
        "length > 0"
    )
    embedding = transform("factors", lambda factor: factor / col("length")).alias(
        "embedding"
    )
    return codes.join(factors, "code").select("descriptor_ui", "articles", embedding)


def find_related_subjects(
    embeddings: DataFrame, vocabulary: Vocabulary, descriptor_ui: str, limit: int = 10
) -> DataFrame:
    """Return a descriptor's cosine nearest neighbours, excluding any that share its branches."""
    is_query = col("descriptor_ui") == descriptor_ui
    query_branches = vocabulary.branches().filter(is_query).select("tree_number")
    same_branch_descriptors = vocabulary.branches().join(
        query_branches, "tree_number", "left_semi"
    )
    return (
        embeddings.join(same_branch_descriptors, "descriptor_ui", "left_anti")
        .withColumn("wanted", embeddings.filter(is_query).select("embedding").scalar())
        .select("descriptor_ui", _dot("embedding", "wanted").alias("similarity"))
        .dropna()
        .orderBy(desc("similarity"), "descriptor_ui")
        .limit(limit)
    )


def descriptor_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Train descriptor embeddings from subject co-occurrences in the tables under `data_dir`."""
    tables = Tables(spark, data_dir)
    return fit_embeddings(tables.citations, tables.vocabulary, dimensions)


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
