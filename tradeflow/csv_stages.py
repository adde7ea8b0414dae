"""The analysis in three stages that hand each other CSV files, for work shared between people.

Each stage starts from saved files alone: the extract needs the taxon names, the allocation
the extract with the checklist and the landings, and the report the allocated flows with
the Red List. A stage can so be run again, or on another machine, without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans import allocation, extract, resolved, risk
from tradeflow.sources.files import read_csv_table, write_csv
from tradeflow.sources.schemas import SCHEMAS
from tradeflow.sources.tables import conform

#: Headers of the species checklist as its publishers name them.
CHECKLIST_HEADERS = {
    "Genus": "genus_name", "Family": "family_name", "Order": "order_name", "Superorder": "superorder_name", "Class": "class_name",
}


def saved_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The input table ``name`` from a CSV file, in its declared types."""
    headers = CHECKLIST_HEADERS if name == "taxonomy" else None
    return conform(read_csv_table(spark, path, SCHEMAS[name], headers), SCHEMAS[name], name)


def save_extract(consumption: DataFrame, names_csv: str, out: str) -> str:
    """Stage 1: shark and ray flows of ``consumption``, with the taxon names of a saved file."""
    names = saved_table(consumption.sparkSession, names_csv, "sciname_metadata")
    flows = extract.extract_flows(consumption, extract.shark_taxon_names(names), names_bound=names.count() + 1)
    return write_csv(flows, out)


def save_resolved_flows(spark: SparkSession, extract_csv: str, checklist_csv: str, landings_csv: str, out: str) -> str:
    """Stage 2: the saved extract, allocated to species."""
    landings, checklist = saved_table(spark, landings_csv, "landings"), saved_table(spark, checklist_csv, "taxonomy")
    allocated = allocation.Allocation(
        allocation.mean_annual_flows(saved_table(spark, extract_csv, "consumption")),
        landings,
        checklist,
        landings_bound=landings.count(),
        taxonomy_bound=checklist.count(),
        checkpoint=True,
    )
    return write_csv(allocated.disaggregated, out)


def species_report(spark: SparkSession, flows_csv: str, red_list_csv: str) -> DataFrame:
    """Stage 3: the saved flows per species, with the Red List score."""
    red_list = saved_table(spark, red_list_csv, "red_list")
    flows = conform(read_csv_table(spark, flows_csv, allocation.RESOLVED_SCHEMA), allocation.RESOLVED_SCHEMA, "flows")
    return resolved.species_report(flows, risk.score_status(red_list), scores_bound=red_list.count())
