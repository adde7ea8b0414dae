"""The streaming extract equals the batch extract of the same files, and resumes."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import rows
from tradeflow.plans.extract import extract_flows, shark_taxon_names
from tradeflow.sources.schemas import CONSUMPTION, SCINAME_METADATA
from tradeflow.sources.tables import read_table
from tradeflow.streaming import start_extract_stream


def test_stream_matches_batch_and_resumes(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tradeflow-stream-")
    landing, out, progress = (os.path.join(work, d) for d in ("landing", "out", "progress"))
    flows = read_table(spark, f"{sf0001}/consumption.parquet", CONSUMPTION)
    names = shark_taxon_names(read_table(spark, f"{sf0001}/sciname_metadata.parquet", SCINAME_METADATA))
    early, late = flows.where("year < 2010"), flows.where("year >= 2010")

    early.write.parquet(os.path.join(landing, "drop1"))
    start_extract_stream(spark, landing + "/*", names, out, progress_dir=progress).awaitTermination()
    first = spark.read.schema(CONSUMPTION).parquet(out).count()
    assert first == extract_flows(early, names).count()

    late.write.parquet(os.path.join(landing, "drop2"))
    start_extract_stream(spark, landing + "/*", names, out, progress_dir=progress).awaitTermination()
    got = rows(spark.read.schema(CONSUMPTION).parquet(out))
    want = rows(extract_flows(flows, names))
    assert sorted(got, key=str) == sorted(want, key=str)
