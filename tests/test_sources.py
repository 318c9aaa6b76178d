"""Reports give the same rows from the tables, from a CSV extract and from the stored prepared table."""

import os

import pytest

from cohortlens.__main__ import main
from cohortlens.plans import reports as R
from cohortlens.plans.refresh import prepare_charge_records
from cohortlens.plans.tables import read_table


@pytest.fixture(scope="module")
def sources(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    tables, csv, prepared = os.path.join(data_root, "sf0.001"), str(folder / "charges.csv"), str(folder / "prepared")
    raw = spark.read.parquet(os.path.join(tables, "charge_records.parquet"))
    raw.write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(csv)
    prepare_charge_records(spark, tables, prepared)
    return tables, csv, prepared


def lines(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("report", [R.related_charges_report, R.cohort_demographics, R.officer_activity_report, R.screened_defendant_timelines])
def test_same_report_from_every_source(spark, sources, report):
    tables, csv, prepared = sources
    expected = lines(report(spark, tables))
    assert expected
    assert lines(report(spark, csv)) == expected
    assert lines(report(spark, read_table(spark, prepared))) == expected


def test_page_of_the_stored_table_from_the_command_line(spark, sources, tmp_path):
    tables, _, prepared = sources
    out = str(tmp_path / "page")
    main(["timeline_report_page", prepared, "--prepared", "--sort", "Defendant", "--ascending", "--page", "1", "--size", "2", "--out", out])
    page = sorted(read_table(spark, out).collect())
    everyone = sorted(row.Defendant for row in R.screened_defendant_timelines(spark, tables).collect())
    assert [(row.position, row.Defendant) for row in page] == [(i + 1, everyone[i]) for i in range(2, min(4, len(everyone)))]
