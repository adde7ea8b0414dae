"""Extinction-risk scoring of allocated flows: Red List scores, status rankings and links,
and volume-weighted producer and consumer scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.constants import DOMESTIC, RED_LIST_ORDER, STATUS_LINK_STAGES
from tradeflow.functions.columns import status_order, status_score
from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.operators.links import flow_links
from tradeflow.operators.ranking import top_n_breakdown
from tradeflow.operators.stack import stack_variants
from tradeflow.plans.allocation import Allocation

S = "source_country_iso3c"
T = "consumption_live_t"


def score_status(red_list: DataFrame) -> DataFrame:
    """One row per assessment: lower-cased species, status, and its 0-4 score (NULL
    outside LC, NT, VU, EN, CR)."""
    return red_list.select(
        F.lower("species").alias("species"), "status", status_score("status").alias("rl_score")
    )


def with_status(resolved: DataFrame, scores: DataFrame, *, scores_bound: int | None = None) -> DataFrame:
    """Resolved flows that have a Red List status, with ``status`` kept only for the five
    scored categories (NULL otherwise) and ``rl_score``.  A species assessed twice counts
    twice."""
    assessed = broadcast_if_bounded(
        scores.where(F.col("status").isNotNull()).select(
            F.col("species").alias("_species"), F.col("status").alias("_status"), "rl_score"
        ),
        scores_bound,
    )
    joined = resolved.join(assessed, resolved["sciname"] == assessed["_species"], "inner")
    return joined.select(
        *resolved.columns,
        F.when(F.col("_status").isin(*RED_LIST_ORDER), F.col("_status")).alias("status"),
        F.col("_status").alias("assessed_status"),
        "rl_score",
    )


def status_rankings(status_rows: DataFrame, n: int = 20) -> DataFrame:
    """Top consumers and producers of assessed flows, split by status."""
    stacked = stack_variants(
        status_rows, "by", [("consumer", {"_group": F.col("consumer_iso3c")}), ("producer", {"_group": F.col(S)})]
    )
    ranked = top_n_breakdown(stacked, "_group", "status", n=n, by=["by"], by_groups=2)
    return ranked.select(
        "by", "rank", "group", F.col("fill").alias("status"), status_order("fill").alias("status_order"),
        "value", "group_total",
    )


def status_flow_links(status_rows: DataFrame, cutoff: float = 0.03) -> DataFrame:
    """Status -> producer -> consumer links for all assessed flows and for traded ones."""
    stacked = stack_variants(
        status_rows,
        "variant",
        [
            ("all", {"_keep": F.lit("y")}),
            ("traded", {"_keep": F.when(F.col("consumption_source") != F.lit(DOMESTIC), F.lit("y"))}),
        ],
    ).where(F.col("_keep").isNotNull())
    return flow_links(stacked, STATUS_LINK_STAGES, cutoff=cutoff, by=["variant"])


def threatened_consumption(allocation: Allocation, scores: DataFrame, *, scores_bound: int | None = None) -> DataFrame:
    """Per year and consumer, tonnes of threatened, other and unassessed species, and what reached no species.

    ``allocation`` has years.  Threatened species score 2 to 4 (VU, EN, CR) in ``scores``, by
    their highest assessment; ``threatened_imported_t`` are those of another country's catch.

    A label's tonnes are split by how much of it falls to each kind of species, and not to
    every species: the weights are summed by kind first, so no flow is fanned out.
    """
    score = scores.groupBy(F.col("species").alias("sciname")).agg(F.max("rl_score").alias("rl_score"))
    score = broadcast_if_bounded(score, scores_bound)
    threatened, other = F.col("rl_score") >= 2, F.col("rl_score") < 2
    kinds = {"threatened": threatened, "not_threatened": other, "unassessed": F.col("rl_score").isNull()}

    def by_kind(species: DataFrame, keys: list[str], share: F.Column) -> DataFrame:
        parts = [F.sum(F.when(kind, share).otherwise(0.0)).alias(f"{name}_share") for name, kind in kinds.items()]
        return species.join(score, "sciname", "left").groupBy(*keys).agg(*parts)

    species = by_kind(allocation.taxa.select("sciname"), ["sciname"], F.lit(1.0))
    labels = by_kind(allocation.weights, [*allocation.keys, "parent"], F.col("prop")).withColumnRenamed("parent", "sciname")
    flows = allocation.flows.groupBy(*allocation.keys, "consumer_iso3c", "sciname").agg(F.sum(T).alias(T))
    named = flows.join(broadcast_if_bounded(species, allocation.taxa_bound), "sciname", "left")
    bound = None if allocation.ledger_bound is None else 4 * allocation.ledger_bound
    renamed = labels.withColumnsRenamed({f"{name}_share": f"{name}_part" for name in kinds})
    split = named.join(broadcast_if_bounded(renamed, bound), [*allocation.keys, "sciname"], "left")

    def tonnes(name: str) -> F.Column:
        share = F.coalesce(f"{name}_share", F.lit(0.0)) + F.coalesce(f"{name}_part", F.lit(0.0))
        return F.col(T) * share

    imported = F.when(F.col(S) != F.col("consumer_iso3c"), tonnes("threatened")).otherwise(0.0)
    nowhere = F.when(F.col("threatened_share").isNull() & F.col("threatened_part").isNull(), F.col(T)).otherwise(0.0)
    return split.groupBy("year", "consumer_iso3c").agg(
        F.sum(tonnes("threatened")).alias("threatened_t"),
        F.sum(imported).alias("threatened_imported_t"),
        F.sum(tonnes("not_threatened")).alias("not_threatened_t"),
        F.sum(tonnes("unassessed")).alias("unassessed_t"),
        F.sum(nowhere).alias("unallocated_t"),
    )


def weighted_risk(
    status_rows: DataFrame, key: str, score_name: str, volume_name: str, *, unscored: str = "propagate"
) -> DataFrame:
    """Volume-weighted mean Red List score and total volume per ``key``.

    Rows with a status outside the five scored ones make the key's score NULL under
    ``unscored="propagate"``, or are left out of both sums under ``"exclude"``.
    """
    if unscored not in ("propagate", "exclude"):
        raise ValueError("unscored must be 'propagate' or 'exclude'")
    rows = status_rows.where(F.col("rl_score").isNotNull()) if unscored == "exclude" else status_rows
    weighted = F.col(T) * F.col("rl_score")
    score = F.when(F.count(weighted) == F.count(F.lit(1)), F.try_divide(F.sum(weighted), F.sum(T)))
    return rows.groupBy(F.col(key).alias(S)).agg(score.alias(score_name), F.sum(T).alias(volume_name))


def risk_comparison(producer: DataFrame, consumer: DataFrame) -> DataFrame:
    """Producer and consumer scores and volumes side by side per country (one row per
    country found on either side), by stacking both tables and grouping once."""
    cols = ["rl_producer_score", "production_live_t", "rl_consumer_score", T]
    none = F.lit(None).cast("double")
    stacked = producer.select(S, *[F.col(c) if c in producer.columns else none.alias(c) for c in cols]).unionByName(
        consumer.select(S, *[F.col(c) if c in consumer.columns else none.alias(c) for c in cols])
    )
    return stacked.groupBy(S).agg(*[F.max(c).alias(c) for c in cols])
