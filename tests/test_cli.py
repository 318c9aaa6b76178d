"""The command-line entry point lists the jobs and stores a result as a table version."""

import os

from cohortlens.__main__ import available_jobs, main
from cohortlens.constants import FAMILY_SELECTION
from cohortlens.plans.tables import read_table


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "related_charges_report" in names and "dashboard_default_refresh" in names
    assert set(names) == set(available_jobs())


def test_runs_a_job_into_a_table(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["top_related_codes", os.path.join(data_root, "sf0.001"), "--selection", FAMILY_SELECTION, "--out", out])
    assert 0 < read_table(spark, out).count() <= 20
