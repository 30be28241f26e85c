"""Health, revenue and scorecard queries against their reference SQL."""

import pytest

from compare import assert_same_rows, duckdb_result
from starmart.plans import services
from starmart.plans import services_sql as q

CASES = [
    (services.health_staging, q.HEALTH_STAGING_SQL, 0),
    (services.revenue_staging, q.REVENUE_STAGING_SQL, 0),
    (services.invalid_revenue_rows, q.INVALID_REVENUE_ROWS_SQL, 0),
    (services.health_capacity_by_lga, q.HEALTH_CAPACITY_BY_LGA_SQL, 0),
    (services.revenue_monthly_by_lga, q.REVENUE_MONTHLY_BY_LGA_SQL, 0),
    (services.revenue_ytd_by_lga, q.REVENUE_YTD_BY_LGA_SQL, 0),
    (services.igr_share_by_lga, q.IGR_SHARE_BY_LGA_SQL, 0),
    (services.staff_vs_revenue_by_lga, q.STAFF_VS_REVENUE_BY_LGA_SQL, 0),
    (services.lga_scorecard, q.LGA_SCORECARD_SQL, 0),
    (services.conflicting_health_returns, q.CONFLICTING_HEALTH_RETURNS_SQL, 0),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql, rel):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duckdb_result(source, sql), rel=rel)
