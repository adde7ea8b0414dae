"""Session settings and shared folders.

Settings that every job relies on are applied with :func:`configure`; folders for
checkpoints and written outputs come from the session (``spark.checkpoint.dir`` and
``spark.tradeflow.output.dir``), never from a machine-local default.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings that the plans in this package are tuned for.  Adaptive execution coalesces
# the small post-aggregation shuffles, turns joins against small runtime results into
# broadcasts and splits skewed partitions (a producer may hold a third of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_CONF = "spark.tradeflow.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/DataFrame checkpoints land in the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return checkpoint_dir(spark)


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of ``job`` run over ``tables_dir``, the same in every application.

    The root is ``spark.tradeflow.output.dir`` when set, else a ``tradeflow-output``
    folder in the checkpoint folder.  Results in it are written through
    :mod:`tradeflow.sources.saved`, so a rerun replaces them as a whole.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        if not has_checkpoint_dir(spark):
            raise RuntimeError(
                f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder shared by all executors "
                "for the files this job writes"
            )
        root = os.path.join(checkpoint_dir(spark), "tradeflow-output")
    token = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    name = tables_dir.rstrip("/").rsplit("/", 1)[-1] or "tables"
    return os.path.join(root, f"{name}-{token}", job)
