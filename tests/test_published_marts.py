"""Marts published as typed tables: names, types, checks before loading, reports and single months."""

import pathlib
from dataclasses import replace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from starmart.plans import marts_sql, monthly
from starmart.session import scratch_name, scratch_path


@pytest.mark.parametrize("scale,job,sql", [
    ("small_dir", monthly.monthly_metrics_mart, marts_sql.MONTHLY_METRICS_MART_SQL),
    ("odd_dir", monthly.monthly_metrics_mart, marts_sql.MONTHLY_METRICS_MART_SQL)])
def test_matches_reference_sql(spark, request, scale, job, sql):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duckdb_result(source, sql))


def files(path: str) -> set[str]:
    return {str(f) for f in pathlib.Path(urlparse(path).path).rglob("*.parquet")}


def test_one_month_is_loaded_again_without_touching_others(spark, small_dir):
    wh = monthly.MonthlyWarehouse(spark, scratch_path(spark, "test-monthly"), small_dir, scratch_name("monthly"))
    wh.build()
    path = wh.layers.path("dwh", "fact_monthly")
    before, rows = files(path), sorted(wh.facts().collect(), key=str)
    wh.monthly = wh.monthly.withColumn("total_revenue", F.col("total_revenue") + 1)
    wh.reload("2024-02")
    changed = before ^ files(path)
    assert changed and all("year_month=2024-02/" in f for f in changed)
    again = sorted(wh.facts().collect(), key=str)
    assert [r for r in again if r.year_month != "2024-02"] == [r for r in rows if r.year_month != "2024-02"]
    assert sum((r.total_revenue or 0) for r in again) > sum((r.total_revenue or 0) for r in rows)

    wh.monthly = wh.monthly.where("month_no != 2 or year != 2024")
    wh.reload("2024-02")
    assert wh.facts().where("year_month = '2024-02'").isEmpty()
    assert wh.facts().count() == sum(r.year_month != "2024-02" for r in rows)
