"""Measure whether articles disrupt or consolidate earlier work (Funk and Owen-Smith's CD index).

An exact count of the articles citing any of an article's references would generate every pair of
citers of a highly cited work. That count alone is therefore estimated with HyperLogLog sketches,
one per reference and year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from arbordex.operators.articles import get_article_years
from arbordex.operators.citation_graph import get_citing_links, join_link_endpoints
from arbordex.operators.joins import join_lookup
from arbordex.sources.tables import Tables
from arbordex.storage.workspace import materialize


def article_disruption(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Score each article from -1 (always cited with its references) to 1 (cited instead of them).

    Among articles published in later years, citing_alone counts those that cite the focal article
    but none of its references, citing_both those that cite it and at least one reference, and
    citing_references those that cite only its references. The first two are exact. The third has a
    standard error of about 1% at the default sketch size and is nearly exact below several hundred.
    """
    tables = Tables(spark, data_dir)
    years = materialize(get_article_years(tables.citations))
    links = materialize(join_link_endpoints(get_citing_links(tables.links), years))
    degrees = materialize(links.groupBy("pmid").agg(count("*").alias("degree")))
    later_links = links.filter(col("pub_year") > col("ref_pub_year"))
    later_links = materialize(join_link_endpoints(later_links, degrees))

    coupled = _filter_pairs_with_shared_reference(later_links, links).groupBy(
        col("ref_pmid").alias("pmid")
    )
    exact_counts = materialize(
        later_links.groupBy(
            col("ref_pmid").alias("pmid"), col("ref_pub_year").alias("pub_year")
        )
        .agg(count("*").alias("citing"))
        .join(coupled.agg(count("*").alias("citing_both")), "pmid", "left")
        .fillna({"citing_both": 0})
    )
    focal_links = join_lookup(links, exact_counts.select("pmid"), ["pmid"], "left_semi")
    citer_estimates = _estimate_later_reference_citers(focal_links, links, sketch_bits)

    citing_alone = col("citing") - col("citing_both")
    citing_both = col("citing_both")
    citing_references = greatest(col("audience") - citing_both, lit(0))
    return exact_counts.join(citer_estimates, "pmid", "left").select(
        "pmid",
        "pub_year",
        citing_alone.alias("citing_alone"),
        "citing_both",
        citing_references.alias("citing_references"),
        ((citing_alone - citing_both) / (col("citing") + citing_references)).alias(
            "disruption"
        ),
    )


def _filter_pairs_with_shared_reference(
    pairs: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the (pmid, ref_pmid) pairs whose articles share at least one reference.

    The lower-degree article's references are looked up among the other's, so a very long
    reference list is not duplicated for each of its article's links.
    """
    citing_has_fewer = col("degree") <= col("ref_degree")
    low_degree = (
        when(citing_has_fewer, col("pmid")).otherwise(col("ref_pmid")).alias("fewer")
    )
    high_degree = (
        when(citing_has_fewer, col("ref_pmid")).otherwise(col("pmid")).alias("more")
    )
    edges = links.select("pmid", "ref_pmid")
    oriented = pairs.select("pmid", "ref_pmid", low_degree, high_degree)
    candidates = join_lookup(oriented, edges.toDF("fewer", "common"), ["fewer"])
    matched = join_lookup(
        candidates, edges.toDF("more", "common"), ["more", "common"], "left_semi"
    )
    return matched.select("pmid", "ref_pmid").distinct()


def _estimate_later_reference_citers(
    focal_links: DataFrame, links: DataFrame, sketch_bits: int
) -> DataFrame:
    """Estimate how many later articles cite each focal article's references, as `audience`."""
    keys = ["ref_pmid", "pub_year"]
    by_year = Window.partitionBy("ref_pmid").orderBy(desc("pub_year"))
    later_years = by_year.rowsBetween(Window.unboundedPreceding, -1)
    sketches = materialize(
        links.filter(col("pub_year").isNotNull())
        .groupBy(*keys)
        .agg(hll_sketch_agg("pmid", sketch_bits).alias("citers"))
        .select(*keys, hll_union_agg("citers").over(later_years).alias("citers"))
        .filter(hll_sketch_estimate("citers") > 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("citers")).alias("audience")
    return (
        join_lookup(focal_links.select("pmid", *keys), sketches, keys)
        .groupBy("pmid")
        .agg(estimate)
    )
