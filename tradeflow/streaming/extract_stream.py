"""Shark-flow extraction over a folder that receives new consumption Parquet files.

Trade data arrive as dated snapshots; instead of re-scanning the whole history for each
drop, the file source picks up only files it has not seen, the same version-window,
end-use and name filters run on them (a stream-static broadcast semi join), and the
Parquet sink appends the rows.  Progress lives in a checkpoint folder, so a restarted
query resumes where it stopped and a batch is never written twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeflow.constants import DIRECT_HUMAN_CONSUMPTION, HS_VERSION_WINDOWS
from tradeflow.plans.extract import extract_flows
from tradeflow.session import checkpoint_dir
from tradeflow.sources.schemas import CONSUMPTION


def extract_stream(
    spark: SparkSession,
    consumption_dir: str,
    names: DataFrame,
    *,
    windows: Iterable[tuple[str, int | None, int | None]] = HS_VERSION_WINDOWS,
    end_use: str = DIRECT_HUMAN_CONSUMPTION,
    max_files_per_trigger: int | None = None,
    names_bound: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the extract of every Parquet file landing in ``consumption_dir``."""
    reader = spark.readStream.schema(CONSUMPTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flows = reader.parquet(consumption_dir)
    return extract_flows(flows, names, windows=windows, end_use=end_use, names_bound=names_bound)


def start_extract_stream(
    spark: SparkSession,
    consumption_dir: str,
    names: DataFrame,
    output_dir: str,
    *,
    progress_dir: str | None = None,
    available_now: bool = True,
    names_bound: int | None = None,
) -> StreamingQuery:
    """Start writing the streaming extract to ``output_dir`` as Parquet.

    ``available_now`` processes what has landed and stops (a scheduled incremental job);
    otherwise the query keeps running.  Progress is kept in ``progress_dir``, by default a
    folder inside the session's checkpoint folder that belongs to the full output path.
    """
    token = hashlib.sha1(output_dir.rstrip("/").encode()).hexdigest()[:16]
    progress = progress_dir or os.path.join(checkpoint_dir(spark), "streams", token)
    writer = (
        extract_stream(spark, consumption_dir, names, names_bound=names_bound)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", progress)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
