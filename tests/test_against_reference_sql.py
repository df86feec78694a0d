"""Every job that has reference SQL returns exactly what DuckDB returns for that SQL,
on the regular data and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dosewise import jobs, jobs_sql
from helpers import assert_same_rows

CHECKED = sorted(n.lower() for n in dir(jobs_sql) if n.isupper() and not n.startswith("_"))
ORDERED = {"sort_by_count", "top_k", "report_suite", "doses_by_age_band", "doses_by_age_band_in_city",
           "doses_by_weekday", "doses_by_weekday_in_city", "top_municipalities", "top_body_sites",
           "doses_by_vaccine"}


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(jobs_sql, name.upper()), ordered=name in ORDERED)
