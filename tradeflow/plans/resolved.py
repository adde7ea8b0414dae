"""Analyses of the allocated (resolved) flows: rankings and the retained/exported table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.constants import DOMESTIC, LATENT_LABEL, RAJIFORMES, SILKY_SHARK, SPECIES_LINK_STAGES
from tradeflow.functions.columns import is_foreign
from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.operators.links import flow_links
from tradeflow.operators.ranking import top_n_breakdown
from tradeflow.operators.stack import stack_variants

S = "source_country_iso3c"
T = "consumption_live_t"


def ranking_by_channel(resolved: DataFrame, group: str, n: int) -> DataFrame:
    """Top ``n`` values of ``group`` by allocated tonnes, split by channel as stored."""
    return top_n_breakdown(resolved, group, "consumption_source", n=n)


def resolved_producer_ranking(resolved: DataFrame, n: int = 25) -> DataFrame:
    """Top producers split by channel and, separately, by data source."""
    stacked = stack_variants(
        resolved,
        "fill_by",
        [
            ("consumption_source", {"_fill": F.col("consumption_source")}),
            ("data_source", {"_fill": F.col("data_source")}),
        ],
    )
    return top_n_breakdown(stacked, S, "_fill", n=n, by=["fill_by"], by_groups=2)


def resolved_exporter_ranking(resolved: DataFrame, n: int = 15) -> DataFrame:
    """Top exporters of non-domestic allocated flows, by channel; NULL is a group."""
    traded = resolved.where(F.col("consumption_source") != F.lit(DOMESTIC))
    return top_n_breakdown(traded, "exporter_iso3c", "consumption_source", n=n)


def _by_groups(rows: DataFrame, groups: list[tuple[str, str]], n: int) -> DataFrame:
    stacked = stack_variants(rows, "by", [(tag, {"_group": F.col(col)}) for tag, col in groups])
    return top_n_breakdown(stacked, "_group", "consumption_source", n=n, by=["by"], by_groups=len(groups))


def resolved_skate_rankings(
    resolved: DataFrame, taxa: DataFrame, n: int = 20, *, taxa_bound: int | None = None
) -> DataFrame:
    """Top skate and ray species and top consumers of them; skate species are those whose
    order is rajiformes after the fold."""
    skates = broadcast_if_bounded(taxa.where(F.col("Order") == F.lit(RAJIFORMES)).select("sciname"), taxa_bound)
    rows = resolved.join(skates, "sciname", "left_semi")
    return _by_groups(rows, [("sciname", "sciname"), ("consumer", "consumer_iso3c")], n)


def resolved_genus_group_rankings(
    resolved: DataFrame, names: DataFrame, n: int = 20, *, names_bound: int | None = None
) -> DataFrame:
    """Top species and top consumers of a name group (the four small-shark genera) in the
    allocated flows, by channel."""
    keyed = broadcast_if_bounded(names.select(F.col("sciname").alias("_name")), names_bound)
    rows = resolved.join(keyed, resolved["sciname"] == keyed["_name"], "left_semi")
    return _by_groups(rows, [("sciname", "sciname"), ("consumer", "consumer_iso3c")], n)


def resolved_case_study_links(
    resolved: DataFrame,
    taxa: DataFrame,
    genus_group: DataFrame,
    *,
    silky: str = SILKY_SHARK,
    cutoff: float = 0.03,
    taxa_bound: int | None = None,
    names_bound: int | None = None,
) -> DataFrame:
    """Species -> producer -> consumer links of the allocated flows for three case studies
    (``taxa`` has one row per name; repeated group names are removed before the join):
    ``skates`` (rajiformes after the fold), ``genus_group`` (the given names) and
    ``silky`` (non-domestic flows only), each with its own node cutoff."""
    skates = broadcast_if_bounded(
        taxa.where(F.col("Order") == F.lit(RAJIFORMES)).select(F.col("sciname").alias("_sk")), taxa_bound
    )
    group = broadcast_if_bounded(genus_group.select(F.col("sciname").alias("_gg")), names_bound)
    flagged = (
        resolved.join(skates, resolved["sciname"] == skates["_sk"], "left")
        .join(group.dropDuplicates(), F.col("sciname") == group["_gg"], "left")
    )
    tagged = flagged.select(
        "*",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_sk").isNotNull(), F.lit("skates")),
                    F.when(F.col("_gg").isNotNull(), F.lit("genus_group")),
                    F.when(
                        (F.col("sciname") == F.lit(silky)) & (F.col("consumption_source") != F.lit(DOMESTIC)),
                        F.lit("silky"),
                    ),
                )
            )
        ).alias("variant"),
    )
    return flow_links(tagged, SPECIES_LINK_STAGES, cutoff=cutoff, by=["variant"])


def resolved_silky_rankings(resolved: DataFrame, n: int = 20, name: str = SILKY_SHARK) -> DataFrame:
    """Silky-shark allocated tonnes ranked by name, consumer and producer, by channel."""
    rows = resolved.where(F.col("sciname") == F.lit(name))
    return _by_groups(
        rows, [("sciname", "sciname"), ("consumer", "consumer_iso3c"), ("producer", S)], n
    )


def species_report(resolved: DataFrame, scores: DataFrame, *, scores_bound: int | None = None) -> DataFrame:
    """Per species of the allocated flows: total, retained, exported and latent tonnes, how
    many countries produce and consume it, and its highest Red List score (NULL without one)."""
    channel = F.col("consumption_source")

    def tonnes(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(T)).otherwise(F.lit(0.0)))

    highest = scores.groupBy(F.col("species").alias("sciname")).agg(F.max("rl_score").alias("rl_score"))
    # The sets hold country codes, a few hundred at most.
    species = resolved.groupBy("sciname").agg(
        F.sum(T).alias("total_t"),
        tonnes(channel == F.lit(DOMESTIC)).alias("retained"),
        tonnes((channel != F.lit(DOMESTIC)) & is_foreign(channel)).alias("exported"),
        tonnes(F.col("data_source") == F.lit(LATENT_LABEL)).alias("latent_t"),
        F.size(F.collect_set(S)).cast("long").alias("producers"),
        F.size(F.collect_set("consumer_iso3c")).cast("long").alias("consumers"),
    )
    return species.join(broadcast_if_bounded(highest, scores_bound), "sciname", "left").select(*species.columns, "rl_score")


def retained_vs_exported(resolved: DataFrame) -> DataFrame:
    """Per species: tonnes retained (domestic), exported (channel contains ``foreign``) and
    the rest (unclassified); each 0 when nothing qualifies."""
    channel = F.col("consumption_source")
    domestic = channel == F.lit(DOMESTIC)
    foreign = is_foreign(channel)

    def tonnes(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col(T)).otherwise(F.lit(0.0)))

    return resolved.groupBy("sciname").agg(
        tonnes(domestic).alias("retained"),
        tonnes(~domestic & foreign).alias("exported"),
        tonnes(~(domestic | foreign) | channel.isNull()).alias("unclassified"),
    )
