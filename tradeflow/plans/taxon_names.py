"""Taxon names that the species checklist lacks, and the checklist names they may stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.similar_names import cleaned, similar
from tradeflow.plans.allocation import checklist

KINDS = ("space", "synonym", "spelling")


def lost_names(flows: DataFrame, landings: DataFrame, red_list: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``table_name``, ``name`` and ``tonnes`` of names without a species in ``taxonomy``; flows may also name a higher rank."""
    taxa = checklist(taxonomy)
    species = taxa.select(F.col("sciname").alias("name"))
    ranks = taxa.select(F.explode(F.array("sciname", "Genus", "Family", "Order", "Class")).alias("name"))
    landed = landings.groupBy(F.lower("species").alias("name")).agg(F.sum("landings").alias("tonnes"))
    assessed = red_list.select(F.lower("species").alias("name")).distinct().withColumn("tonnes", F.lit(None).cast("double"))
    traded = flows.groupBy(F.col("sciname").alias("name")).agg(F.sum("consumption_live_t").alias("tonnes"))
    parts = {"landings": (landed, species), "red_list": (assessed, species), "flows": (traded, ranks)}
    tagged = [names.join(known, "name", "left_anti").select(F.lit(table).alias("table_name"), "name", "tonnes") for table, (names, known) in parts.items()]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])


def name_matches(lost: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``lost`` names with their candidates from ``taxonomy``, by the first kind of match that gives any.

    ``space``: equal but for case and white space; ``synonym``: an other name of the species;
    ``spelling``: one or two letters differ.  A name without candidates has one row of kind ``none``.
    """
    names = lost.select("name", cleaned("name").alias("clean")).distinct()
    species = taxonomy.select(F.lower("species_binomial").alias("candidate"), "edge_scientific_name")
    species = species.select("candidate", cleaned("candidate").alias("clean"), cleaned("edge_scientific_name").alias("synonym"))
    near = similar(names.select(F.col("clean").alias("name")), species.select(F.col("clean").alias("candidate")))
    near = near.select(F.col("name").alias("clean"), F.col("candidate").alias("meant"))
    spelled = species.select("candidate", F.col("clean").alias("meant")).join(near, "meant").select("clean", "candidate")
    found = [species.select("clean", "candidate"), species.select(F.col("synonym").alias("clean"), "candidate"), spelled]
    tagged = [rows.select("clean", "candidate", F.lit(i).alias("kind")) for i, rows in enumerate(found)]
    candidates = names.join(tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).distinct(), "clean").drop("clean")
    first = candidates.withColumn("first", F.min("kind").over(Window.partitionBy("name"))).where("kind = first").drop("first")
    kind = F.when(F.col("kind").isNull(), "none")
    for i, name in enumerate(KINDS):
        kind = kind.when(F.col("kind") == i, name)
    return lost.join(first, "name", "left").select("table_name", "name", "candidate", kind.alias("kind"), "tonnes")
