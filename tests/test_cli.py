"""The command line lists jobs and saves a job's result to a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tradeflow import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("disaggregate_flows", "export_share_by_country", "status_flow_links", "table_profile"):
        assert f"{name}:" in out


def test_runs_a_job_and_refuses_to_overwrite(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="tradeflow-cli-"), "shares")
    assert cli.main(["export_share_by_country", sf0001, "--out", out, "--format", "csv"]) == 0
    from tradeflow import catalog
    from tradeflow.sources.files import read_csv

    expected = catalog.export_share_by_country(spark, sf0001)
    assert read_csv(spark, out, expected.schema).count() == expected.count()
    with pytest.raises(Exception):
        cli.main(["export_share_by_country", sf0001, "--out", out])


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere", "--out", "/nowhere/out"])


def test_shared_inputs_reuse_one_set_of_intermediates(spark, sf0001):
    from tradeflow import catalog

    assert catalog.Inputs(spark, sf0001) is not catalog.Inputs(spark, sf0001)
    with catalog.shared_inputs(spark, sf0001) as shared:
        assert catalog.Inputs(spark, sf0001 + "/") is shared
        assert shared.allocation() is shared.allocation()
        inside = catalog.resolved_species_ranking(spark, sf0001).count()
    assert catalog.Inputs(spark, sf0001) is not shared
    assert inside == catalog.resolved_species_ranking(spark, sf0001).count()


def test_all_jobs_in_one_batch(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="tradeflow-cli-"), "reports")
    assert cli.main(["--all", sf0001, "--out", out]) == 0
    assert set(os.listdir(out)) == set(cli.jobs())
