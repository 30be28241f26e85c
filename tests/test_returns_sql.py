"""Return-history and planning queries against their reference SQL."""

import pytest

from compare import assert_same_rows, duckdb_result
from starmart.plans import analytics, returns
from starmart.plans import returns_sql as q

CASES = [
    (returns.current_school_returns, q.CURRENT_SCHOOL_RETURNS_SQL, 0),
    (returns.conflicting_school_returns, q.CONFLICTING_SCHOOL_RETURNS_SQL, 0),
    (returns.invalid_school_returns, q.INVALID_SCHOOL_RETURNS_SQL, 0),
    (returns.late_return_files, q.LATE_RETURN_FILES_SQL, 0),
    (returns.landing_load_audit, q.LANDING_LOAD_AUDIT_SQL, 0),
    (returns.school_year_gaps, q.SCHOOL_YEAR_GAPS_SQL, 0),
    (returns.school_dimension_history, q.SCHOOL_DIMENSION_HISTORY_SQL, 0),
    (analytics.education_lga_year_summary, q.EDUCATION_LGA_YEAR_SUMMARY_SQL, 0),
    (analytics.education_type_ownership_breakdown, q.EDUCATION_TYPE_OWNERSHIP_BREAKDOWN_SQL, 0),
    (analytics.gender_parity_by_lga, q.GENDER_PARITY_BY_LGA_SQL, 0),
    (analytics.lga_ratio_rank, q.LGA_RATIO_RANK_SQL, 0),
    (analytics.top_schools_per_lga, q.TOP_SCHOOLS_PER_LGA_SQL, 0),
    (analytics.teacher_shortage_schools, q.TEACHER_SHORTAGE_SCHOOLS_SQL, 0),
    (analytics.classroom_crowding, q.CLASSROOM_CROWDING_SQL, 0),
    (analytics.enrolment_growth_by_school, q.ENROLMENT_GROWTH_BY_SCHOOL_SQL, 0),
    (analytics.ratio_quantiles_by_lga, q.RATIO_QUANTILES_BY_LGA_SQL, 0),
    (analytics.enrolment_trend_by_school, q.ENROLMENT_TREND_BY_SCHOOL_SQL, 0),
    (analytics.lga_enrolment_change, q.LGA_ENROLMENT_CHANGE_SQL, 0),
    (analytics.school_type_pivot_by_lga, q.SCHOOL_TYPE_PIVOT_BY_LGA_SQL, 0),
    (analytics.teacher_gap_by_lga, q.TEACHER_GAP_BY_LGA_SQL, 0),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql, rel):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duckdb_result(source, sql), rel=rel)
