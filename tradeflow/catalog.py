"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding ``consumption.parquet``,
``sciname_metadata.parquet`` and the other tables, and returns the job's result as a lazy
DataFrame.  Jobs that hand data on as files (the extract, the saved series, the resolved
flows, the modellers' tables) also write them to the session's output folder (see
:func:`tradeflow.session.output_dir`), where a rerun replaces them as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.constants import FOREIGN, FOREIGN_STEP_2, SERIES_YEARS, TRADE_LINK_STAGES
from tradeflow.functions.columns import collapse_channel, is_foreign
from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.operators.links import flow_links as _flow_links
from tradeflow.operators.ranking import top_n_breakdown as _top_n_breakdown
from tradeflow.operators.series import series_by_category as _series_by_category
from tradeflow.operators.series import series_faceted as _series_faceted
from tradeflow.plans import allocation, extract, resolved, risk, shares, taxon_names
from tradeflow.plans.version_breaks import version_break_effects as _version_break_effects
from tradeflow.refresh import SavedStages
from tradeflow.session import output_dir
from tradeflow.sources import saved
from tradeflow.sources.files import read_csv, write_csv, write_parquet
from tradeflow.sources.profile import table_profile as _table_profile
from tradeflow.sources.schemas import CONSUMPTION
from tradeflow.sources.tables import Tables, read_table


_SHARED: dict[tuple[str, str], "Inputs"] = {}


class Inputs:
    """The tables of one folder and the intermediate results built from them.

    Each job builds its own instance, so jobs stay independent.  Inside
    :func:`shared_inputs` all jobs over the same folder get one instance, so the extract
    and the allocation (with its checkpoints) are built once for a batch of reports.
    """

    def __new__(cls, spark: SparkSession, tables_dir: str):
        shared = _SHARED.get((spark.sparkContext.applicationId, tables_dir.rstrip("/")))
        return shared if shared is not None else super().__new__(cls)

    def __init__(self, spark: SparkSession, tables_dir: str):
        if getattr(self, "tables", None) is not None:
            return
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)
        self.stages: SavedStages | None = None

    def bound(self, name: str) -> int:
        """Row count of a whole input table: the proven bound behind each broadcast."""
        return self.tables.row_count(name)

    def shark_names(self, distinct: bool = False) -> DataFrame:
        return extract.shark_taxon_names(self.tables.sciname_metadata, distinct=distinct)

    def extract(self) -> DataFrame:
        """The extract; in :func:`saved_inputs`, as it was saved."""
        return self.stages.read("extract") if self.stages else self._extract

    @cached_property
    def _extract(self) -> DataFrame:
        return extract.extract_flows(
            self.tables.consumption,
            self.shark_names(),
            names_bound=self.bound("sciname_metadata") + 1,
        )

    def genus_group(self) -> DataFrame:
        names = extract.genus_group_names(self.tables.sciname_metadata)
        return extract.rows_with_names(self.extract(), names, names_bound=self.bound("sciname_metadata"))

    def skates(self) -> DataFrame:
        names = extract.skate_names(self.tables.sciname_metadata)
        return extract.skate_flows(self.extract(), names, names_bound=self.bound("sciname_metadata"))

    def silky(self) -> DataFrame:
        return extract.silky_flows(self.extract())

    def status_rows(self) -> DataFrame:
        scores = risk.score_status(self.tables.red_list)
        return risk.with_status(self.resolved(), scores, scores_bound=self.bound("red_list"))

    def save(self, df: DataFrame, job: str, name: str, write: Callable[..., str] = write_parquet, **options) -> str:
        """Write ``df`` as the current result ``name`` of ``job`` and return where its files are."""
        with saved.replacing(self.spark, f"{output_dir(self.spark, job, self.tables_dir)}/{name}") as path:
            return write(df, path, **options)

    def allocation(self) -> allocation.Allocation:
        return self._allocation

    def resolved(self) -> DataFrame:
        """The allocated flows; in :func:`saved_inputs`, as they were saved."""
        return self.stages.read("flows") if self.stages else self.allocation().disaggregated

    def resolved_totals(self) -> DataFrame:
        """Flows with the tonnes of :meth:`resolved` per country, channel and data source, but not per species."""
        return self.resolved() if self.stages else self.allocation().unsplit

    @cached_property
    def _allocation(self) -> allocation.Allocation:
        flows = allocation.mean_annual_flows(self.extract())
        return allocation.Allocation(
            flows,
            self.tables.landings,
            self.tables.taxonomy,
            landings_bound=self.bound("landings"),
            taxonomy_bound=self.bound("taxonomy"),
            checkpoint=True,
        )


@contextmanager
def shared_inputs(spark: SparkSession, tables_dir: str) -> Iterator[Inputs]:
    """Within the block, every job over ``tables_dir`` reuses one :class:`Inputs`: the
    extract plan and the allocation's checkpointed flows and ledger are built once."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    outer = _SHARED.get(key)
    inputs = outer or Inputs(spark, tables_dir)
    _SHARED[key] = inputs
    try:
        yield inputs
    finally:
        if outer is None:
            del _SHARED[key]


@contextmanager
def saved_inputs(spark: SparkSession, tables_dir: str) -> Iterator[Inputs]:
    """Within the block, every job over ``tables_dir`` starts from the saved extract and the
    saved allocated flows, which are first rebuilt if a table they depend on has changed."""
    with shared_inputs(spark, tables_dir) as inputs:
        before, stages = inputs.stages, SavedStages(inputs.tables, output_dir(spark, "stages", tables_dir))
        stages.refresh("flows")
        inputs.stages = stages
        try:
            yield inputs
        finally:
            inputs.stages = before


# --- extraction -------------------------------------------------------------------------


def shark_taxon_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon names counted as sharks, rays and chimaeras."""
    return Inputs(spark, tables_dir).shark_names(distinct=True)


def extract_shark_consumption_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shark flows for direct human consumption, one HS version per year (not written)."""
    return Inputs(spark, tables_dir).extract()


def extract_shark_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production records of shark, ray and chimaera names."""
    inp = Inputs(spark, tables_dir)
    return extract.extract_production(
        inp.tables.prod, inp.shark_names(), names_bound=inp.bound("sciname_metadata") + 1
    )


# --- allocation -------------------------------------------------------------------------


def normalize_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased species checklist with ray orders folded into rajiformes."""
    return allocation.normalize_taxonomy(Tables(spark, tables_dir).taxonomy)


def prepare_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landings ledger with taxonomic ranks."""
    return Inputs(spark, tables_dir).allocation().ledger


def mean_annual_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean annual shark flows over 2012-2019 of at least 1 t."""
    return allocation.mean_annual_flows(Inputs(spark, tables_dir).extract())


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: mean annual flow tonnes against reported landings."""
    alloc = Inputs(spark, tables_dir).allocation()
    return allocation.reconcile_totals(alloc.flows, alloc.ledger)


def species_level_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after deducting species-level flows."""
    return Inputs(spark, tables_dir).allocation().species_level_ledger


def allocation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, producer and parent: each remaining species' share of the landings."""
    return Inputs(spark, tables_dir).allocation().weights


def landings_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as each allocation level leaves it."""
    return Inputs(spark, tables_dir).allocation().landings_ledger


def latent_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings left after the allocation, as domestic consumption."""
    return Inputs(spark, tables_dir).allocation().latent_landings


def disaggregated_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved flows (not written)."""
    return Inputs(spark, tables_dir).resolved()


def threatened_consumption_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer's tonnes of threatened, other and unassessed species per year, 1996-2023.

    Every year is allocated on its own, against the full reported landings.
    """
    inp = Inputs(spark, tables_dir)
    keys = ["year", "source_country_iso3c", "consumer_iso3c", "sciname"]
    yearly = allocation.Allocation(
        inp.extract().groupBy(*keys).agg(F.sum("consumption_live_t").alias("consumption_live_t")),
        inp.tables.landings,
        inp.tables.taxonomy,
        landings_bound=inp.bound("landings"),
        taxonomy_bound=inp.bound("taxonomy"),
        years=SERIES_YEARS,
        checkpoint=True,
    )
    return risk.threatened_consumption(yearly, risk.score_status(inp.tables.red_list), scores_bound=inp.bound("red_list"))


def lost_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of flows, landings and Red List that the checklist lacks, and what they may mean."""
    inp = Inputs(spark, tables_dir)
    flows = allocation.mean_annual_flows(inp.extract())
    lost = taxon_names.lost_names(flows, inp.tables.landings, inp.tables.red_list, inp.tables.taxonomy)
    return taxon_names.name_matches(lost, inp.tables.taxonomy)


def version_break_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real changes and effects of the trade-code version at each switch of versions."""
    inp = Inputs(spark, tables_dir)
    bound = inp.bound("sciname_metadata") + 1
    flows = extract.extract_flows(inp.tables.consumption, inp.shark_names(), windows=None, names_bound=bound)
    return _version_break_effects(flows)


def unmatched_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coarse flows with no remaining landed species of their producer under their name."""
    return Inputs(spark, tables_dir).allocation().unmatched_flows


def allocation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnage checks of the allocation."""
    return Inputs(spark, tables_dir).allocation().audit


def disaggregate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split coarse mean flows down to species and add latent landings.

    Writes the resolved flows as headed CSV, the unmatched flows as a Parquet side table
    and the tonnage audit (ledger total after each level) as CSV, then returns the
    resolved flows read back from the CSV.
    """
    inp = Inputs(spark, tables_dir)
    alloc = inp.allocation()
    resolved_path = inp.save(alloc.disaggregated, "disaggregate_flows", "consumption_resolved", write_csv)
    inp.save(alloc.unmatched_flows, "disaggregate_flows", "consumption_unmatched")
    inp.save(alloc.audit, "disaggregate_flows", "allocation_audit", write_csv)
    return read_csv(spark, resolved_path, alloc.disaggregated.schema)


# --- extraction jobs that hand data on as files ------------------------------------------


def extract_shark_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract shark flows, write them and the taxon name table, return the written extract."""
    inp = Inputs(spark, tables_dir)
    path = inp.save(inp.extract(), "extract_shark_consumption", "consumption_sharks")
    inp.save(inp.tables.sciname_metadata, "extract_shark_consumption", "sciname")
    return read_table(spark, path, CONSUMPTION, "extract")


def extract_shark_production_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract shark production records, write them and return the written table."""
    inp = Inputs(spark, tables_dir)
    prod = extract_shark_production(spark, tables_dir)
    path = inp.save(prod, "extract_shark_production", "prod_sharks")
    return spark.read.schema(prod.schema).parquet(path)


def consistent_hs_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HS version per year over all taxa, saved as Parquet partitioned by version and
    year, and read back from the saved copy."""
    inp = Inputs(spark, tables_dir)
    series = extract.consistent_hs_series(inp.tables.consumption)
    path = inp.save(series, "consistent_hs_series", "consumption", partition_by=("hs_version", "year"))
    return read_table(spark, path, CONSUMPTION, "consistent_hs_series").select(*inp.tables.consumption.columns)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and row count of the consumption table as it is stored."""
    return _table_profile(spark.read.parquet(Tables(spark, tables_dir).path("consumption")))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract as headed CSV and read it back with its schema."""
    inp = Inputs(spark, tables_dir)
    flows = inp.extract()
    path = inp.save(flows, "csv_round_trip", "consumption_sharks", write_csv)
    return read_csv(spark, path, flows.schema)


# --- export shares -----------------------------------------------------------------------


def export_share_by_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual domestic and foreign shares per producer and taxon."""
    return shares.export_share_by_taxon(Inputs(spark, tables_dir).extract())


def export_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual domestic and foreign shares per producer over all taxa."""
    return shares.export_share_by_country(Inputs(spark, tables_dir).extract())


def export_share_focus_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual export share of ten major producers."""
    return shares.export_share_focus_countries(Inputs(spark, tables_dir).extract())


def export_share_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named producers by average export share over 1996-2023, with each year's share."""
    inp = Inputs(spark, tables_dir)
    return shares.export_share_ranking(
        inp.extract(), inp.tables.countries, countries_bound=inp.bound("countries")
    )


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer over 2013-2023: mean export share, mean consumed and exported tonnes.
    Written as headed CSV for modellers and returned as read back."""
    inp = Inputs(spark, tables_dir)
    summary = shares.export_summary(inp.extract())
    path = inp.save(summary, "export_summary", "elasmo_export_shares", write_csv)
    return read_csv(spark, path, summary.schema)


def export_summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of the export summary."""
    return shares.export_summary_totals(shares.export_summary(Inputs(spark, tables_dir).extract()))


def export_share_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and year with exports: share, consumed and exported tonnes."""
    return shares.export_share_panel(Inputs(spark, tables_dir).extract())


def export_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOESS trend of export share against consumed tonnes for ten major producers."""
    return shares.export_share_trend(Inputs(spark, tables_dir).extract())


# --- chart tables over the extract -------------------------------------------------------


def _foreign(df: DataFrame) -> DataFrame:
    return df.where(is_foreign())


def _recent_foreign(df: DataFrame) -> DataFrame:
    return df.where(is_foreign() & F.col("year").between(2017, 2023))


def _two_dimensions(rows: DataFrame, cutoff: float | None) -> DataFrame:
    """Series by producer and by consumer from one pass over ``rows``."""
    stacked = rows.select(
        "year",
        "consumption_live_t",
        F.inline(
            F.array(
                F.struct(F.lit("source").alias("dimension"), F.col("source_country_iso3c").alias("_cat")),
                F.struct(F.lit("consumer").alias("dimension"), F.col("consumer_iso3c").alias("_cat")),
            )
        ),
    )
    return _series_by_category(stacked, "_cat", by=["dimension"], cutoff=cutoff)


def series_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tonnes per consumer with consumers under 3% merged into Other."""
    return _series_by_category(Inputs(spark, tables_dir).extract(), "consumer_iso3c", cutoff=0.03)


def series_faceted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tonnes per consumer within each of the three largest collapsed channels."""
    rows = Inputs(spark, tables_dir).extract().withColumn("consumption_source", collapse_channel())
    return _series_faceted(rows, "consumer_iso3c", "consumption_source", 3)


def flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon -> producer -> consumer links of exported flows in 2017-2023."""
    return _flow_links(_recent_foreign(Inputs(spark, tables_dir).extract()), TRADE_LINK_STAGES, cutoff=0.03)


def top_n_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest consumers, split by channel."""
    return _top_n_breakdown(Inputs(spark, tables_dir).extract(), "consumer_iso3c", "consumption_source", n=10)


def _per_capita(rows: DataFrame, year: int = 2023, n: int = 10) -> DataFrame:
    ranked = _top_n_breakdown(
        rows.where(F.col("year") == F.lit(year)),
        "consumer_iso3c",
        "consumption_source",
        measure="consumption_percap_live_kg",
        n=n,
    )
    return ranked.select(
        "rank",
        F.col("group").alias("consumer_iso3c"),
        F.col("fill").alias("consumption_source"),
        "value",
        "group_total",
    )


def per_capita_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers by summed kg per head in 2023, split by channel."""
    return _per_capita(Inputs(spark, tables_dir).extract())


def channel_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tonnes by channel as stored."""
    return _series_by_category(Inputs(spark, tables_dir).extract(), "consumption_source")


def _step_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).extract().where(F.col("consumption_source") == F.lit(FOREIGN_STEP_2))


def intermediary_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tonnes re-exported through each intermediary."""
    return _series_by_category(_step_two(spark, tables_dir), "exporter_iso3c")


def intermediary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest intermediaries of 2023."""
    rows = _step_two(spark, tables_dir).where(F.col("year") == F.lit(2023))
    return _top_n_breakdown(rows, "exporter_iso3c", n=10).select(
        "rank", F.col("group").alias("exporter_iso3c"), F.col("group_total").alias("consumption_live_t")
    )


def genus_group_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows of the four small-shark genera."""
    return Inputs(spark, tables_dir).genus_group()


def genus_group_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tonnes of the four genera by producer and by consumer."""
    return _two_dimensions(Inputs(spark, tables_dir).genus_group(), None)


def uk_genus_group_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers of the four genera consumed in the United Kingdom."""
    rows = Inputs(spark, tables_dir).genus_group().where(F.col("consumer_iso3c") == F.lit("GBR"))
    return _series_by_category(rows, "source_country_iso3c")


def uk_genus_group_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxa of the four genera imported by the United Kingdom."""
    rows = _foreign(Inputs(spark, tables_dir).genus_group().where(F.col("consumer_iso3c") == F.lit("GBR")))
    return _series_by_category(rows, "sciname", cutoff=0.03)


def genus_group_flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon -> producer -> consumer links of exported four-genera meat, 2017-2023."""
    return _flow_links(_recent_foreign(Inputs(spark, tables_dir).genus_group()), TRADE_LINK_STAGES, cutoff=0.03)


def genus_group_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers of the four genera by kg per head in 2023."""
    return _per_capita(Inputs(spark, tables_dir).genus_group())


def silky_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silky-shark flows."""
    return Inputs(spark, tables_dir).silky()


def silky_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual silky-shark tonnes by producer and by consumer."""
    return _two_dimensions(Inputs(spark, tables_dir).silky(), 0.03)


def silky_flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon -> producer -> consumer links of exported silky-shark meat, 2017-2023."""
    return _flow_links(_recent_foreign(Inputs(spark, tables_dir).silky()), TRADE_LINK_STAGES, cutoff=0.03)


def silky_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers of silky shark by kg per head in 2023."""
    return _per_capita(Inputs(spark, tables_dir).silky())


def _tope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).extract().where(F.col("sciname").contains("galeorhinus"))


def galeorhinus_export_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual foreign share of tope-shark catch per producer and name."""
    return shares.galeorhinus_export_share(Inputs(spark, tables_dir).extract())


def galeorhinus_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers of tope shark exported by Argentina, New Zealand and South Africa."""
    rows = _foreign(_tope(spark, tables_dir)).where(F.col("source_country_iso3c").isin("ARG", "NZL", "ZAF"))
    return _series_by_category(rows, "consumer_iso3c", stacked=False)


def galeorhinus_sources_for_australia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers of tope shark consumed in Australia."""
    rows = _tope(spark, tables_dir).where(F.col("consumer_iso3c") == F.lit("AUS"))
    return _series_by_category(rows, "source_country_iso3c", cutoff=0.03)


def galeorhinus_destinations_from_argentina(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers of tope shark produced by Argentina."""
    rows = _tope(spark, tables_dir).where(F.col("source_country_iso3c") == F.lit("ARG"))
    return _series_by_category(rows, "consumer_iso3c", cutoff=0.01)


def skate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skate flows (by trade-code taxon), export channels collapsed."""
    return Inputs(spark, tables_dir).skates()


def skate_consumer_series_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual skate tonnes per consumer within the three largest channels."""
    return _series_faceted(Inputs(spark, tables_dir).skates(), "consumer_iso3c", "consumption_source", 3)


def skate_consumer_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual skate tonnes per consumer: all flows, and exported flows only."""
    rows = Inputs(spark, tables_dir).skates()
    stacked = rows.select(
        "year",
        "consumer_iso3c",
        "consumption_live_t",
        F.explode(
            F.array_compact(
                F.array(F.lit("all"), F.when(F.col("consumption_source") == F.lit(FOREIGN), F.lit("foreign")))
            )
        ).alias("variant"),
    )
    return _series_by_category(stacked, "consumer_iso3c", by=["variant"])


def skate_destinations_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers of skate produced by Argentina and by South Korea, each with its own cutoff."""
    rows = Inputs(spark, tables_dir).skates().where(F.col("source_country_iso3c").isin("ARG", "KOR"))
    return _series_by_category(rows, "consumer_iso3c", by=["source_country_iso3c"], cutoff=0.03)


def korea_import_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers supplying South Korea's imports: all shark taxa, and skates.

    One scan: each imported row is tagged ``all_taxa`` and, when its trade-code taxon is
    a skate, also ``skates``; the series is then computed per tag.
    """
    inp = Inputs(spark, tables_dir)
    imports = _foreign(inp.extract().where(F.col("consumer_iso3c") == F.lit("KOR")))
    skates = extract.skate_names(inp.tables.sciname_metadata).select(F.col("sciname").alias("_skate")).distinct()
    skates = broadcast_if_bounded(skates, inp.bound("sciname_metadata"))
    flagged = imports.join(skates, imports["sciname_hs_modified"] == skates["_skate"], "left")
    tagged = flagged.select(
        "year",
        "source_country_iso3c",
        "consumption_live_t",
        F.explode(
            F.array_compact(F.array(F.lit("all_taxa"), F.when(F.col("_skate").isNotNull(), F.lit("skates"))))
        ).alias("variant"),
    )
    return _series_by_category(tagged, "source_country_iso3c", by=["variant"], cutoff=0.03)


def skate_flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon -> producer -> consumer links of exported skate meat, 2017-2023."""
    rows = Inputs(spark, tables_dir).skates()
    rows = rows.where(
        (F.col("consumption_source") == F.lit(FOREIGN))
        & F.col("year").between(2017, 2023)
        & (F.col("sciname") != F.lit("rajiformes"))
    )
    return _flow_links(rows, TRADE_LINK_STAGES, cutoff=0.03)


# --- analyses of the allocated flows -----------------------------------------------------


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).resolved()


def resolved_species_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen species with the most allocated tonnes, by channel."""
    return resolved.ranking_by_channel(_resolved(spark, tables_dir), "sciname", 15)


def resolved_consumer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen consumers with the most allocated tonnes, by channel."""
    return resolved.ranking_by_channel(Inputs(spark, tables_dir).resolved_totals(), "consumer_iso3c", 15)


def resolved_producer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 largest producers by channel and by data source."""
    return resolved.resolved_producer_ranking(Inputs(spark, tables_dir).resolved_totals())


def raw_producer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 largest producers of the extract over all years, by channel."""
    return _top_n_breakdown(
        Inputs(spark, tables_dir).extract(), "source_country_iso3c", "consumption_source", n=25
    )


def resolved_exporter_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen largest exporters of allocated traded tonnes, by channel."""
    return resolved.resolved_exporter_ranking(Inputs(spark, tables_dir).resolved_totals())


def resolved_skate_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top skate species and their top consumers in the allocated flows."""
    inp = Inputs(spark, tables_dir)
    alloc = inp.allocation()
    return resolved.resolved_skate_rankings(inp.resolved(), alloc.taxa, taxa_bound=inp.bound("taxonomy"))


def resolved_genus_group_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top species and consumers of the four small-shark genera in the allocated flows."""
    inp = Inputs(spark, tables_dir)
    names = extract.genus_group_names(inp.tables.sciname_metadata)
    return resolved.resolved_genus_group_rankings(
        inp.resolved(), names, names_bound=inp.bound("sciname_metadata")
    )


def resolved_case_study_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species -> producer -> consumer links of allocated skate, four-genera and traded
    silky-shark flows."""
    inp = Inputs(spark, tables_dir)
    alloc = inp.allocation()
    return resolved.resolved_case_study_links(
        inp.resolved(),
        alloc.taxa,
        extract.genus_group_names(inp.tables.sciname_metadata),
        taxa_bound=inp.bound("taxonomy"),
        names_bound=inp.bound("sciname_metadata"),
    )


def resolved_silky_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silky-shark allocated tonnes by name, consumer and producer."""
    return resolved.resolved_silky_rankings(_resolved(spark, tables_dir))


def species_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allocated species with its tonnes, countries and Red List score (no files involved)."""
    inp = Inputs(spark, tables_dir)
    scores = risk.score_status(inp.tables.red_list)
    return resolved.species_report(inp.resolved(), scores, scores_bound=inp.bound("red_list"))


def retained_vs_exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species, retained against exported allocated tonnes.  Writes the table and the
    resolved flows beside it as headed CSV and returns the table as read back."""
    inp = Inputs(spark, tables_dir)
    flows = inp.resolved()
    table = resolved.retained_vs_exported(flows)
    path = inp.save(table, "retained_vs_exported", "shark_sp_retain_export", write_csv)
    inp.save(flows, "retained_vs_exported", "consumption_resolved", write_csv)
    return read_csv(spark, path, table.schema)


def score_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red List assessments scored 0 to 4."""
    return risk.score_status(Tables(spark, tables_dir).red_list)


def status_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest consumers and producers, split by Red List status."""
    return risk.status_rankings(Inputs(spark, tables_dir).status_rows())


def status_flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status -> producer -> consumer links for all and for traded allocated flows."""
    return risk.status_flow_links(Inputs(spark, tables_dir).status_rows())


def _genus_group_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    names = extract.genus_group_names(inp.tables.sciname_metadata)
    flows = extract.rows_with_names(
        inp.resolved(), names, names_bound=inp.bound("sciname_metadata")
    )
    scores = risk.score_status(inp.tables.red_list)
    return risk.with_status(flows, scores, scores_bound=inp.bound("red_list"))


def producer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted Red List score of each producer's four-genera allocated tonnes."""
    return risk.weighted_risk(
        _genus_group_status_rows(spark, tables_dir), "source_country_iso3c", "rl_producer_score", "production_live_t"
    )


def consumer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted Red List score of each consumer's four-genera allocated tonnes."""
    return risk.weighted_risk(
        _genus_group_status_rows(spark, tables_dir), "consumer_iso3c", "rl_consumer_score", "consumption_live_t"
    )


def risk_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer and consumer risk scores side by side per country."""
    rows = _genus_group_status_rows(spark, tables_dir)
    return risk.risk_comparison(
        risk.weighted_risk(rows, "source_country_iso3c", "rl_producer_score", "production_live_t"),
        risk.weighted_risk(rows, "consumer_iso3c", "rl_consumer_score", "consumption_live_t"),
    )
