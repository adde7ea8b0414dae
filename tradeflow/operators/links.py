"""Weighted links between successive stages of a flow path: the data behind Sankey charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.constants import OTHER


def flow_links(
    rows: DataFrame,
    stages: Sequence[tuple[str, str]],
    *,
    cutoff: float | None = None,
    value: str = "consumption_live_t",
    by: Sequence[str] = (),
    other_label: str = OTHER,
) -> DataFrame:
    """Links between stage ``i`` and ``i + 1`` of each flow, weighted by ``value``.

    ``stages`` lists ``(column, label)`` pairs in path order.  Per stage, a node (NULL is
    one) whose total is strictly below ``cutoff`` x the total of the rows becomes
    ``other_label``; nodes are per stage, so a country can be both producer and consumer.
    With ``by`` columns, everything is computed per group.

    Returns ``(*by, stage, from_stage_label, from_node, to_stage_label, to_node, value)``.
    """
    by = list(by)
    cols = [c for c, _ in stages]
    m = len(stages)
    if m < 2:
        raise ValueError("flow_links needs at least two stages")
    # Paths first: one row per distinct path, partially aggregated before the shuffle.
    paths = rows.groupBy(*by, *[F.col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(cols)]).agg(
        F.sum(value).alias("_v")
    )
    links = paths.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("stage"),
                        F.col(f"_s{i}").alias("from_node"),
                        F.col(f"_s{i + 1}").alias("to_node"),
                        F.col("_v").alias("value"),
                    )
                    for i in range(m - 1)
                ]
            )
        ),
    )
    if cutoff is not None:
        nodes = (
            paths.select(
                *by,
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(i + 1).alias("stage"), F.col(f"_s{i}").alias("node"), F.col("_v").alias("v"))
                            for i in range(m)
                        ]
                    )
                ),
            )
            .groupBy(*by, "stage", "node")
            .agg(F.sum("v").alias("_nt"))
        )
        per_stage = Window.partitionBy(*by, "stage")
        labels = nodes.select(
            *by,
            "stage",
            "node",
            F.when(F.col("_nt") < F.lit(float(cutoff)) * F.sum("_nt").over(per_stage), F.lit(other_label))
            .otherwise(F.col("node"))
            .alias("label"),
        )
        src = labels.select(*[F.col(b).alias(f"_fb_{b}") for b in by], F.col("stage").alias("_fs"),
                            F.col("node").alias("_fn"), F.col("label").alias("_fl"))
        dst = labels.select(*[F.col(b).alias(f"_tb_{b}") for b in by], F.col("stage").alias("_ts"),
                            F.col("node").alias("_tn"), F.col("label").alias("_tl"))
        cond = (links["stage"] == src["_fs"]) & links["from_node"].eqNullSafe(src["_fn"])
        for b in by:
            cond = cond & links[b].eqNullSafe(src[f"_fb_{b}"])
        links = links.join(src, cond, "inner")
        cond = ((links["stage"] + 1) == dst["_ts"]) & links["to_node"].eqNullSafe(dst["_tn"])
        for b in by:
            cond = cond & links[b].eqNullSafe(dst[f"_tb_{b}"])
        links = links.join(dst, cond, "inner").select(
            *by, "stage", F.col("_fl").alias("from_node"), F.col("_tl").alias("to_node"), "value"
        )
    stage_label = F.element_at(F.array(*[F.lit(lbl) for _, lbl in stages]), F.col("stage"))
    next_label = F.element_at(F.array(*[F.lit(lbl) for _, lbl in stages]), F.col("stage") + 1)
    return (
        links.groupBy(*by, "stage", "from_node", "to_node")
        .agg(F.sum("value").alias("value"))
        .select(
            *by,
            F.col("stage").cast("int").alias("stage"),
            stage_label.alias("from_stage_label"),
            "from_node",
            next_label.alias("to_stage_label"),
            "to_node",
            "value",
        )
    )
