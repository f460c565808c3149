"""Validates every reference and publishes a deduplicated, acyclic citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from arbordex.operators.articles import get_article_years
from arbordex.operators.citation_graph import join_link_endpoints
from arbordex.operators.cycles import find_cyclic_links
from arbordex.operators.joins import join_lookup
from arbordex.sources.tables import Tables
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize

_LINK_KEY_COLUMNS = ["pmid", "ref_type", "ref_pmid"]


def validate_links(
    store: Store, links_df: DataFrame, citations_df: DataFrame
) -> DataFrame:
    """Publish valid links as `citation_links` and invalid links as `quarantined_links`.

    Returns each distinct link with its occurrence count and the first matching status:

        no_target   the target ID is null
        unknown     the source or target is not in the catalogue
        self        the source and target are the same article
        future      the target was published in a later year than the source
        circular    the link is part of a cycle of otherwise valid citations
        ok          none of the above
    """
    articles_df = materialize(
        get_article_years(citations_df).withColumn("is_known", lit(True))
    )
    deduplicated_df = links_df.groupBy(*_LINK_KEY_COLUMNS).agg(
        count("*").alias("copies")
    )
    reject_reason = (
        when(col("ref_pmid").isNull(), "no_target")
        .when(col("is_known").isNull() | col("ref_is_known").isNull(), "unknown")
        .when(col("pmid") == col("ref_pmid"), "self")
        .when(col("ref_pub_year") > col("pub_year"), "future")
    )
    enriched_df = join_link_endpoints(deduplicated_df, articles_df, "left")
    checked_df = materialize(
        enriched_df.select(*_LINK_KEY_COLUMNS, "copies", reject_reason.alias("fault"))
    )

    is_citation = col("ref_type") == "Cites"
    cyclic_df = find_cyclic_links(
        checked_df.filter(is_citation & col("fault").isNull())
    )
    cyclic_df = cyclic_df.withColumns(
        {"ref_type": lit("Cites"), "cycle": lit("circular")}
    )
    status = coalesce("fault", "cycle", lit("ok")).alias("status")
    status_df = join_lookup(checked_df, cyclic_df, _LINK_KEY_COLUMNS, "left").select(
        *_LINK_KEY_COLUMNS, "copies", status
    )
    status_df = materialize(status_df)
    with store.commit() as commit:
        commit.replace(
            "citation_links",
            status_df.filter(col("status") == "ok").select(*_LINK_KEY_COLUMNS),
        )
        commit.replace("quarantined_links", status_df.filter(col("status") != "ok"))
    return status_df


def citation_link_validation_job(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run `validate_links` on the references in a table directory."""
    tables = Tables(spark, data_dir)
    return validate_links(
        Store.at(spark, location, "valid-links"), tables.links, tables.citations
    )
