"""Saved stages of the analysis, rebuilt only where an input has changed.

    extract (consumption, taxon names) -> flows (checklist, landings) -> report (Red List)

Every stage starts from the saved tables of those before it. Its manifest entry records the
state of each table and stage it was built from, so a later run, also one of another
application, can tell what is still current without reading the tables again: unchanged
files mean unchanged rows. Only where files have changed are their rows compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.joins import broadcast_if_bounded
from tradeflow.plans import allocation, extract, risk
from tradeflow.sources import saved
from tradeflow.sources.files import write_parquet
from tradeflow.sources.tables import Tables


@dataclass(frozen=True)
class Stage:
    """What a stage reads, and how it is built from the tables and the saved stages."""

    tables: tuple[str, ...]
    stages: tuple[str, ...]
    build: Callable[[Tables, dict[str, DataFrame]], DataFrame]


def _extract(tables: Tables, _: dict[str, DataFrame]) -> DataFrame:
    names = extract.shark_taxon_names(tables.sciname_metadata)
    return extract.extract_flows(tables.consumption, names, names_bound=tables.row_count("sciname_metadata") + 1)


def _flows(tables: Tables, stages: dict[str, DataFrame]) -> DataFrame:
    return allocation.Allocation(
        allocation.mean_annual_flows(stages["extract"]),
        tables.landings,
        tables.taxonomy,
        landings_bound=tables.row_count("landings"),
        taxonomy_bound=tables.row_count("taxonomy"),
        checkpoint=True,
    ).disaggregated


def _report(tables: Tables, stages: dict[str, DataFrame]) -> DataFrame:
    """Per consumer, the tonnes of species whose highest score is 2 to 4."""
    scores = risk.score_status(tables.red_list).groupBy(F.col("species").alias("sciname")).agg(F.max("rl_score").alias("rl_score"))
    scored = stages["flows"].join(broadcast_if_bounded(scores, tables.row_count("red_list")), "sciname", "left")
    threatened = F.when(F.col("rl_score") >= 2, F.col("consumption_live_t")).otherwise(0.0)
    return scored.groupBy("consumer_iso3c").agg(F.sum(threatened).alias("threatened_t"))


STAGES = {
    "extract": Stage(("consumption", "sciname_metadata"), (), _extract),
    "flows": Stage(("taxonomy", "landings"), ("extract",), _flows),
    "report": Stage(("red_list",), ("flows",), _report),
}


class SavedStages:
    """The stages saved under ``root``, a folder that all executors and later runs share."""

    def __init__(self, tables: Tables, root: str):
        self.spark, self.tables, self.root = tables.spark, tables, root.rstrip("/")
        self.files: dict[str, str] = {}

    def read(self, name: str) -> DataFrame:
        """The current rows of a saved stage; they stay readable if the stage is rebuilt later."""
        entry = saved.current(self.spark, f"{self.root}/{name}")
        if entry is None:
            raise ValueError(f"{self.root}/{name} has no complete result; run refresh first")
        return self.spark.read.parquet(entry.files)

    def refresh(self, last: str = "report") -> list[str]:
        """Bring the stage ``last`` and those it needs up to date; returns the names of the rebuilt ones."""
        rebuilt = [name for before in STAGES[last].stages for name in self.refresh(before)]
        return rebuilt + [last] if self._update(last) else rebuilt

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables.path(name))

    def _update(self, name: str) -> bool:
        stage, result = STAGES[name], f"{self.root}/{name}"
        entry = saved.current(self.spark, result)
        before = {f"stage {other}": saved.current(self.spark, f"{self.root}/{other}").files for other in stage.stages}
        files = {f"files of {table}": saved.file_state(self.spark, self.tables.path(table)) for table in stage.tables}
        known = entry.built_from if entry else {}
        if entry and known.items() >= (before | files).items():
            return False
        changed = [table for table in stage.tables if known.get(f"files of {table}") != files[f"files of {table}"]]
        states = {f"rows of {table}": known.get(f"rows of {table}") for table in stage.tables}
        states |= {f"rows of {table}": saved.row_state(self._table(table)) for table in changed}
        built_from = before | files | states
        if entry and known.items() >= (before | states).items():
            saved.record(self.spark, result, entry.files, built_from)  # the same rows in other files
            return False
        with saved.replacing(self.spark, result, built_from) as path:
            write_parquet(stage.build(self.tables, {other: self.read(other) for other in stage.stages}), path)
        return True
