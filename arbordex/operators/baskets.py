"""Descriptor co-occurrence counts and frequent itemsets."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
    struct,
)

from arbordex.operators.articles import collect_article_subjects
from arbordex.operators.joins import join_lookup
from arbordex.operators.pairs import explode_pairs_within
from arbordex.operators.ranking import assign_codes
from arbordex.operators.vocabulary import Vocabulary
from arbordex.session import task_count
from arbordex.storage.workspace import materialize


@dataclass(frozen=True)
class Baskets:
    """The descriptor sets of all indexed articles, as (pmid, descriptors) rows in `articles`."""

    articles: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def of(cls, citations: DataFrame, vocabulary: Vocabulary) -> "Baskets":
        """Materialize the descriptor sets so multi-pass analyses do not rescan the catalogue."""
        return cls(
            materialize(collect_article_subjects(citations, vocabulary)), vocabulary
        )

    @cached_property
    def total(self) -> int:
        """The number of articles."""
        return self.articles.count()

    @cached_property
    def descriptor_counts(self) -> DataFrame:
        """The article count (`articles`) for each descriptor_ui in use."""
        descriptors = self.articles.select(
            explode("descriptors").alias("descriptor_ui")
        )
        return materialize(
            descriptors.groupBy("descriptor_ui").agg(count("*").alias("articles"))
        )

    def pair_counts(self, min_articles: int) -> DataFrame:
        """Return pairs descriptor_a < descriptor_b that co-occur in `min_articles` or more articles.

        `articles` is the co-occurrence count; articles_a and articles_b are per-descriptor totals.
        """
        pairs = explode_pairs_within(
            self.articles, "descriptors", "descriptor_a", "descriptor_b"
        )
        counts = pairs.groupBy("descriptor_a", "descriptor_b").agg(
            count("*").alias("articles")
        )
        return self._with_totals(counts.filter(col("articles") >= min_articles))

    def _with_totals(self, pairs: DataFrame) -> DataFrame:
        """Add articles_a and articles_b, the article counts of descriptor_a and descriptor_b."""
        joined = pairs
        for side in "ab":
            totals = self.descriptor_counts.toDF(
                f"descriptor_{side}", f"articles_{side}"
            )
            joined = joined.join(self.vocabulary.lookup(totals), f"descriptor_{side}")
        return joined.select(*pairs.columns, "articles_a", "articles_b")

    def frequent_sets(self, min_articles: int, max_size: int) -> DataFrame:
        """Return itemsets of size 2 to `max_size` with a support count of at least `min_articles`.

        Each row has a sorted `descriptors` array and its support count, `articles`. Itemsets grow
        one descriptor at a time, using only descriptors that are frequent with the itemset's
        prefix. MLlib's FPGrowth is unsuitable because it has no size limit: a few copies of one
        article with a hundred headings would make it enumerate 2^100 itemsets.
        """
        basket_counts = self.by_rarity(min_articles).groupBy("descriptors").count()
        prefixes = _extend_itemsets(
            materialize(basket_counts.toDF("rest", "articles")), "item_1"
        )
        levels = []
        for size in range(2, max_size + 1):
            *prefix_cols, last_col = item_cols = [
                f"item_{i}" for i in range(1, size + 1)
            ]
            counts = (
                _extend_itemsets(prefixes, last_col)
                .groupBy(*item_cols)
                .agg(F.sum("articles").alias("articles"))
            )
            frequent = materialize(counts.filter(col("articles") >= min_articles))
            descriptors = sort_array(array(*item_cols)).alias("descriptors")
            levels.append(frequent.select(descriptors, "articles"))
            if size < max_size:
                extensions = frequent.groupBy(*prefix_cols).agg(
                    collect_list(last_col).alias("partners")
                )
                pruned = join_lookup(
                    prefixes.filter(F.size("rest") > 1), extensions, prefix_cols
                )
                pruned = pruned.withColumn("rest", array_intersect("rest", "partners"))
                prefixes = _extend_itemsets(pruned.drop("partners"), last_col)
        return reduce(DataFrame.unionByName, levels)

    def by_rarity(self, min_articles: int = 1) -> DataFrame:
        """Return each pmid's `descriptors` with support of at least `min_articles`, rarest first."""
        frequent = self.descriptor_counts.filter(col("articles") >= min_articles)
        ordered = sort_array(collect_list(struct("articles", "descriptor_ui")))
        return self._regroup(frequent, ordered["descriptor_ui"].alias("descriptors"))

    def rarity_tokens(self) -> DataFrame:
        """Encode each pmid's descriptors as ascending int `tokens`; rarer ones get lower codes."""
        codes = assign_codes(self.descriptor_counts, ["articles", "descriptor_ui"])
        return self._regroup(codes, sort_array(collect_list("code")).alias("tokens"))

    def _regroup(self, descriptor_lookup: DataFrame, agg_expr: Column) -> DataFrame:
        """Join a descriptor lookup and aggregate by pmid, repartitioning before the explode."""
        return (
            self.articles.repartition(task_count(self.articles.sparkSession), "pmid")
            .select("pmid", explode("descriptors").alias("descriptor_ui"))
            .join(self.vocabulary.lookup(descriptor_lookup), "descriptor_ui")
            .groupBy("pmid")
            .agg(agg_expr)
        )


def _extend_itemsets(prefixes: DataFrame, item_col: str) -> DataFrame:
    """Explode `rest` into `item_col`, keeping only the subsequent items in each row's `rest`."""
    return (
        prefixes.select("*", posexplode("rest").alias("taken", item_col))
        .withColumn("rest", F.slice("rest", col("taken") + 2, F.size("rest")))
        .drop("taken")
    )
