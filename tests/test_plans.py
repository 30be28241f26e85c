"""Physical plans: no Python in the data path, pruned scans, no single-partition windows."""

import pytest

from starmart.plans import education


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_education_fact_reads_only_its_years(spark, small_dir):
    plan = _plan(education.education_fact(spark, small_dir, years=[2022, 2024]))
    scans = [line for line in plan.splitlines() if "education_raw" in line]
    assert scans and all("In(year, [2022,2024])" in line for line in scans)
