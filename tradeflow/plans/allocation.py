"""Hierarchical allocation of coarsely labelled flows down to species.

Flows named at genus, family, order or class level are split among the species their
producer still has landings for, in proportion to those landings, one level after
another; what each level hands out is deducted from the landings ledger before the next.
Landings left at the end become domestic consumption of the producer.

Plan.  The ledger (one row per producer and landed species) is small and bounded by the
landings table, while the flows grow with the data.  Per (producer, parent taxon), a
level hands out ``T x prop`` to each species, where ``T`` is the producer's flow total
under that name and ``prop = r / R`` the species' share of the remaining landings ``R``
of that parent.  So the whole cascade runs on the ledger: it is hash-partitioned by
producer once, the four per-level windows (producer, rank) reuse that partitioning, and
the per-(producer, name) flow totals are looked up once, before the first of them.  The
flows are aggregated once and joined to the resulting weights once; they are never
shuffled per level.

With ``years``, every year has a ledger of its own that starts from the same landings.  All
of them go through the same plan at once, as (producer, year) takes the place of the producer.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tradeflow.constants import (
    ALLOCATION_YEARS,
    DISAGGREGATED_LABEL,
    DOMESTIC,
    LATENT_LABEL,
    LEDGER_EPS,
    MIN_LANDINGS_T,
    MIN_MEAN_FLOW_T,
    ORDERS_FOLDED_INTO_RAJIFORMES,
    RAJIFORMES,
    UNKNOWN_SOURCE,
)
from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.session import ensure_checkpoint_dir, has_checkpoint_dir

S = "source_country_iso3c"
T = "consumption_live_t"
FLOW_KEYS = [S, "exporter_iso3c", "consumer_iso3c", "consumption_source", "sciname"]
RANKS = ["Genus", "Family", "Order", "Superorder", "Class"]
# Allocation levels below species, in order, with the taxonomy column naming the parent.
LEVELS: tuple[tuple[str, str], ...] = (
    ("genus", "Genus"),
    ("family", "Family"),
    ("order", "Order"),
    ("class", "Class"),
)
LEDGER_LEVELS = ("species",) + tuple(level for level, _ in LEVELS)
RESOLVED_COLUMNS = [*FLOW_KEYS, T, "data_source"]
RESOLVED_SCHEMA = StructType([StructField(c, DoubleType() if c == T else StringType()) for c in RESOLVED_COLUMNS])


def checklist(
    taxonomy: DataFrame,
    fold_orders: Iterable[str] = ORDERS_FOLDED_INTO_RAJIFORMES,
    into: str = RAJIFORMES,
) -> DataFrame:
    """The species checklist in lower case, with three ray orders folded into ``rajiformes``."""
    order = F.lower("order_name")
    order = F.when(order.isin(*list(fold_orders)), F.lit(into)).otherwise(order)
    return taxonomy.select(
        F.lower("species_binomial").alias("sciname"),
        F.lower("genus_name").alias("Genus"),
        F.lower("family_name").alias("Family"),
        order.alias("Order"),
        F.lower("superorder_name").alias("Superorder"),
        F.lower("class_name").alias("Class"),
    )


def normalize_taxonomy(
    taxonomy: DataFrame,
    fold_orders: Iterable[str] = ORDERS_FOLDED_INTO_RAJIFORMES,
    into: str = RAJIFORMES,
) -> DataFrame:
    """Lower-cased species checklist, one row per ``sciname``, with three ray orders folded
    into ``rajiformes``.

    Rows that are equal after cleaning count once.  A species listed with two different
    rank sets stops the job with an error when the result is computed.
    """
    per_name = checklist(taxonomy, fold_orders, into).groupBy("sciname").agg(
        F.min(F.struct(*RANKS)).alias("_lo"), F.max(F.struct(*RANKS)).alias("_hi")
    )
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    checked = per_name.where(
        F.when(
            conflict,
            F.raise_error(F.concat(F.lit("taxonomy lists conflicting ranks for species "), F.col("sciname"))),
        ).otherwise(F.lit(True))
    )
    return checked.select("sciname", *[F.col(f"_lo.{r}").alias(r) for r in RANKS])


def _landings_ledger_flagged(
    landings: DataFrame, taxa: DataFrame, min_t: float, taxa_bound: int | None
) -> DataFrame:
    summed = (
        landings.where(F.col("landings") >= F.lit(float(min_t)))
        .select(F.col("country").alias(S), F.lower("species").alias("sciname"), "landings")
        .groupBy(S, "sciname")
        .agg(F.sum("landings").alias("landings"))
    )
    ranks = broadcast_if_bounded(taxa.withColumn("_in_taxonomy", F.lit(True)), taxa_bound)
    return summed.join(ranks, "sciname", "left").select(
        S, "sciname", "landings", *RANKS, F.coalesce("_in_taxonomy", F.lit(False)).alias("_in_taxonomy")
    )


def prepare_landings(
    landings: DataFrame, taxa: DataFrame, min_t: float = MIN_LANDINGS_T, *, taxa_bound: int | None = None
) -> DataFrame:
    """The landings ledger: per (country, lower-cased species), tonnes of rows of at least
    ``min_t`` summed, with the species' ranks (NULL when the taxonomy lacks it)."""
    return _landings_ledger_flagged(landings, taxa, min_t, taxa_bound).drop("_in_taxonomy")


def mean_annual_flows(
    extract: DataFrame, years: tuple[int, int] = ALLOCATION_YEARS, min_t: float = MIN_MEAN_FLOW_T
) -> DataFrame:
    """Mean annual tonnes over ``years`` per flow key (absent years count 0), keeping means
    of at least ``min_t``.  A NULL exporter is a key value of its own."""
    lo, hi = years
    span = float(hi - lo + 1)
    return (
        extract.where(F.col("year").between(lo, hi))
        .groupBy(*FLOW_KEYS)
        .agg((F.sum(T) / F.lit(span)).alias(T))
        .where(F.col(T) >= F.lit(float(min_t)))
    )


def reconcile_totals(flows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per producer in either table: flow total, landings total and their absolute gap.

    The two per-producer totals are stacked and grouped once instead of full-joined, so a
    producer present on one side only keeps a NULL for the other and a NULL producer is
    one group, with a single small shuffle.
    """
    trade = flows.groupBy(S).agg(F.sum(T).alias("trade_total"), F.lit(None).cast("double").alias("landings_total"))
    land = ledger.groupBy(S).agg(F.lit(None).cast("double").alias("trade_total"), F.sum("landings").alias("landings_total"))
    both = trade.unionByName(land).groupBy(S).agg(
        F.max("trade_total").alias("trade_total"), F.max("landings_total").alias("landings_total")
    )
    return both.select(
        S, "trade_total", "landings_total", F.abs(F.col("trade_total") - F.col("landings_total")).alias("diff")
    )


class Allocation:
    """The allocation of mean annual ``flows`` against a landings ledger.

    ``flows`` is :func:`mean_annual_flows`; ``landings`` the raw landings table and
    ``taxonomy`` the raw species checklist, cleaned here with :func:`normalize_taxonomy`
    and :func:`prepare_landings`.  ``landings_bound`` and ``taxonomy_bound`` are row counts
    of those two tables; every broadcast below is of a table that derives from one of them
    and cannot outgrow a fixed multiple of it.  Without bounds, joins are left to adaptive
    execution.

    With ``years`` (first and last), ``flows`` have a ``year`` and are allocated year by year,
    each against the full landings; all results then have a ``year`` as well.

    Results are lazy DataFrames; building them runs nothing.
    """

    def __init__(
        self,
        flows: DataFrame,
        landings: DataFrame,
        taxonomy: DataFrame,
        *,
        eps: float = LEDGER_EPS,
        min_landings_t: float = MIN_LANDINGS_T,
        landings_bound: int | None = None,
        taxonomy_bound: int | None = None,
        years: tuple[int, int] | None = None,
        checkpoint: bool = False,
    ):
        self.checkpoint = checkpoint
        self.keys = [S] if years is None else [S, "year"]
        self._flows = flows
        self.eps = float(eps)
        self.taxa = normalize_taxonomy(taxonomy)
        self.taxa_bound = taxonomy_bound
        ledger = _landings_ledger_flagged(landings, self.taxa, min_landings_t, taxonomy_bound)
        if years is not None:
            ledger = ledger.select("*", F.explode(F.sequence(*map(F.lit, years))).alias("year"))
        number = 1 if years is None else years[1] - years[0] + 1
        self.ledger_bound = None if landings_bound is None else number * landings_bound
        # One exchange of the summed landings serves every later window over (producer, rank).
        self._ledger = ledger.repartition(*self.keys)

    def _cut(self, df: DataFrame) -> DataFrame:
        """With ``checkpoint``, materialise ``df`` in the session's checkpoint folder.

        This cuts the lineage at the hand-off points of the allocation (the mean flows and
        the cascaded ledger): a lost executor then recomputes from the saved copy, and the
        plans built on top stay small for the optimizer.  A session without a checkpoint
        folder keeps the full lineage.
        """
        if not self.checkpoint or not has_checkpoint_dir(df.sparkSession):
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def flows(self) -> DataFrame:
        """The mean annual flows being allocated (materialised on first use with ``checkpoint``)."""
        return self._cut(self._flows)

    def _bounded(self, df: DataFrame, per_ledger_row: int) -> DataFrame:
        bound = None if self.ledger_bound is None else per_ledger_row * self.ledger_bound
        return broadcast_if_bounded(df, bound)

    @cached_property
    def ledger(self) -> DataFrame:
        """The landings ledger before any deduction (:func:`prepare_landings`)."""
        return self._ledger.drop("_in_taxonomy")

    @cached_property
    def _flow_totals(self) -> DataFrame:
        """Per producer, a map from name to flow tonnes, only for names the ledger can ask
        about: its own species (when in the taxonomy) and its rank values.  The map holds
        at most five entries per ledger row of the producer, so the table is broadcast to
        the cascade."""
        keys = self._ledger.select(
            *self.keys,
            F.explode(
                F.array(F.when(F.col("_in_taxonomy"), F.col("sciname")), *[F.col(rank) for _, rank in LEVELS])
            ).alias("sciname"),
        ).where(F.col("sciname").isNotNull())
        totals = self.flows.groupBy(*self.keys, "sciname").agg(F.sum(T).alias("_t"))
        totals = totals.join(self._bounded(keys, 5), [*self.keys, "sciname"], "left_semi")
        per_source = totals.groupBy(*self.keys).agg(
            F.map_from_entries(F.collect_list(F.struct("sciname", "_t"))).alias("_ft")
        )
        return self._bounded(per_source, 1)

    @cached_property
    def wide_ledger(self) -> DataFrame:
        """One row per species-level ledger row with its remaining landings after each level
        (``_r0`` species ... ``_r4`` class; NULL once exhausted) and its weight within its
        parent at each level below species (``_p1`` genus ... ``_p4`` class).

        The ledger arrives hash-partitioned by producer, so the four windows over
        (producer, rank) and the broadcast lookup of flow totals add no shuffle.  Each row
        takes the five totals it needs from its producer's map and leaves the map behind.
        """
        eps = F.lit(self.eps)
        base = [*self.keys, "sciname", *RANKS]
        names = [F.when(F.col("_in_taxonomy"), F.col("sciname")), *(F.col(rank) for _, rank in LEVELS)]
        totals = [F.coalesce(F.element_at("_ft", name), F.lit(0.0)).alias(f"_t{i}") for i, name in enumerate(names)]
        led = self._ledger.join(self._flow_totals, self.keys, "left").select(*base, "landings", *totals)
        led = led.withColumn("_r0", F.col("landings") - F.col("_t0")).where(F.col("_r0") > eps).drop("landings", "_t0")
        done = ["_r0"]
        for i, (_, rank) in enumerate(LEVELS, start=1):
            prev = F.col(f"_r{i - 1}")
            rank_col = F.col(rank)
            prop = F.when(rank_col.isNotNull() & prev.isNotNull(), prev / F.sum(prev).over(Window.partitionBy(*self.keys, rank)))
            led = led.select("*", prop.alias(f"_p{i}"))
            left = prev - F.col(f"_t{i}") * F.col(f"_p{i}")
            led = led.select("*", F.when(rank_col.isNull(), prev).when(left > eps, left).alias(f"_r{i}"))
            done += [f"_p{i}", f"_r{i}"]
        return self._cut(led.select(*base, *done))

    @cached_property
    def species_level_ledger(self) -> DataFrame:
        """The ledger after deducting flows already named at species level."""
        return self.wide_ledger.select(*self.keys, "sciname", F.col("_r0").alias("landings"), *RANKS)

    @cached_property
    def landings_ledger(self) -> DataFrame:
        """``(level, source, sciname, landings)``: the ledger as each level leaves it."""
        entries = [
            F.struct(F.lit(level).alias("level"), F.col(f"_r{i}").alias("landings"))
            for i, level in enumerate(LEDGER_LEVELS)
        ]
        return (
            self.wide_ledger.select(*self.keys, "sciname", F.inline(F.array(*entries)))
            .where(F.col("landings").isNotNull())
            .select("level", *self.keys, "sciname", "landings")
        )

    @cached_property
    def weights(self) -> DataFrame:
        """``(level, source, parent, sciname, prop)``: each remaining species' share of its
        parent's landings at each level; the props of one (level, source, parent) sum to 1."""
        entries = [
            F.struct(
                F.lit(level).alias("level"), F.col(rank).alias("parent"), F.col(f"_p{i}").alias("prop")
            )
            for i, (level, rank) in enumerate(LEVELS, start=1)
        ]
        return (
            self.wide_ledger.select(*self.keys, "sciname", F.inline(F.array(*entries)))
            .where(F.col("prop").isNotNull())
            .select("level", *self.keys, "parent", "sciname", "prop")
        )

    @cached_property
    def latent_landings(self) -> DataFrame:
        """Landings left after the class level, as domestic consumption of the producer."""
        return self.wide_ledger.where(F.col("_r4").isNotNull()).select(
            *self.keys,
            F.lit(None).cast("string").alias("exporter_iso3c"),
            F.col(S).alias("consumer_iso3c"),
            F.lit(DOMESTIC).alias("consumption_source"),
            "sciname",
            F.col("_r4").alias(T),
            F.lit(LATENT_LABEL).alias("data_source"),
        )

    @cached_property
    def species_flows(self) -> DataFrame:
        """Flows already named at species level; they pass through unchanged."""
        names = broadcast_if_bounded(self.taxa.select("sciname"), self.taxa_bound)
        return self.flows.join(names, "sciname", "left_semi").select(*self.flows.columns)

    @cached_property
    def split_flows(self) -> DataFrame:
        """Coarse flows fanned out to species: one row per (flow, matching weight), with the
        flow's tonnes times the weight.  A name at two ranks is split at both."""
        w = self._bounded(self.weights.select(*self.keys, F.col("parent").alias("_name"), F.col("sciname").alias("_w_sp"), "prop"), 4)
        joined = self.flows.withColumn("_name", F.col("sciname")).join(w, [*self.keys, "_name"])
        return joined.select(
            *self.keys,
            "exporter_iso3c",
            "consumer_iso3c",
            "consumption_source",
            F.col("_w_sp").alias("sciname"),
            (F.col(T) * F.col("prop")).alias(T),
        )

    @cached_property
    def disaggregated(self) -> DataFrame:
        """The resolved flows: species flows and split flows labelled as trade data, then
        the latent landings.  Keys may repeat; rows are not re-summed."""
        return self._with_species_and_latent(self.split_flows)

    @cached_property
    def unsplit(self) -> DataFrame:
        """The resolved flows before coarse names are split: the same tonnes per producer,
        exporter, consumer, channel and data source, for results that don't ask for species.

        The weights of one parent sum to 1, so a coarse flow counts whole at each level where
        its name has landed species left, and no row is fanned out to them."""
        parents = self.weights.select("level", *self.keys, F.col("parent").alias("_name")).distinct()
        joined = self.flows.withColumn("_name", F.col("sciname")).join(self._bounded(parents, 4), [*self.keys, "_name"])
        return self._with_species_and_latent(joined.select(*self.keys, *FLOW_KEYS[1:], T))

    def _with_species_and_latent(self, coarse: DataFrame) -> DataFrame:
        """``coarse`` with the species flows, both labelled as trade data, and the latent landings."""
        trade = (
            self.species_flows.select(*self.keys, *FLOW_KEYS[1:], T)
            .unionByName(coarse)
            .withColumn("data_source", F.lit(DISAGGREGATED_LABEL))
        )
        return trade.unionByName(self.latent_landings).select(*RESOLVED_COLUMNS, *self.keys[1:])

    @cached_property
    def _level_names(self) -> DataFrame:
        entries = [F.struct(F.lit(level).alias("level"), F.col(rank).alias("_name")) for level, rank in LEVELS]
        names = self.taxa.select(F.inline(F.array(*entries))).where(F.col("_name").isNotNull()).distinct()
        return broadcast_if_bounded(names, None if self.taxa_bound is None else 4 * self.taxa_bound)

    @cached_property
    def unmatched_flows(self) -> DataFrame:
        """Coarse flows whose producer has no remaining landed species under their name at
        that level, one row per (level, flow)."""
        names = self._level_names
        candidates = self.flows.join(names, self.flows["sciname"] == names["_name"], "inner")
        alive = self._bounded(self.weights.select("level", *self.keys, F.col("parent").alias("_name")), 4)
        unmatched = candidates.join(alive, ["level", *self.keys, "_name"], "left_anti")
        return unmatched.select("level", *FLOW_KEYS, T, *self.keys[1:])

    @cached_property
    def _name_flags(self) -> DataFrame:
        entries = [F.struct(F.col("sciname").alias("_name"), F.lit(True).alias("_sp"), F.lit(False).alias("_rk"))]
        entries += [
            F.struct(F.col(rank).alias("_name"), F.lit(False).alias("_sp"), F.lit(True).alias("_rk"))
            for _, rank in LEVELS
        ]
        flags = (
            self.taxa.select(F.inline(F.array(*entries)))
            .where(F.col("_name").isNotNull())
            .groupBy("_name")
            .agg(F.max("_sp").alias("_sp"), F.max("_rk").alias("_rk"))
        )
        return broadcast_if_bounded(flags, None if self.taxa_bound is None else 5 * self.taxa_bound)

    @cached_property
    def audit(self) -> DataFrame:
        """``(metric, tonnes)``: ledger total after each level, volume to split (non-species
        flows of known producers), unmatched volume and unranked volume (names at no rank)."""
        zero = F.lit(0.0)
        ledger_totals = self.wide_ledger.agg(
            *[F.coalesce(F.sum(f"_r{i}"), zero).alias(f"ledger_{level}") for i, level in enumerate(LEDGER_LEVELS)]
        )
        flags = self._name_flags
        f = self.flows.join(flags, self.flows["sciname"] == flags["_name"], "left")
        not_species = ~F.coalesce(F.col("_sp"), F.lit(False))
        not_ranked = ~F.coalesce(F.col("_rk"), F.lit(False))
        flow_totals = f.agg(
            F.coalesce(
                F.sum(F.when(not_species & (F.col(S) != F.lit(UNKNOWN_SOURCE)), F.col(T))), zero
            ).alias("to_disaggregate"),
            F.coalesce(F.sum(F.when(not_species & not_ranked, F.col(T))), zero).alias("unranked"),
        )
        unmatched = self.unmatched_flows.agg(F.coalesce(F.sum(T), zero).alias("unmatched"))

        def rows(df: DataFrame) -> DataFrame:
            return df.select(
                F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("tonnes")) for c in df.columns]))
            )

        return rows(ledger_totals).unionByName(rows(flow_totals)).unionByName(rows(unmatched))
