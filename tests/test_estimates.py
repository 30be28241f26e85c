"""Approximate queries against exact brute-force answers, the sample and the fan-out report."""

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from starmart.plans import estimates
from starmart.plans import returns_sql as q
from starmart.plans.returns_sql import CURRENT_RETURNS_SQL
from starmart.plans.education_sql import STAGED_RETURNS_SQL


@pytest.mark.parametrize("scale", ["medium_dir", "odd_dir"])
def test_distinct_school_estimates_within_bounds(spark, request, scale):
    source = request.getfixturevalue(scale)
    exact = duckdb_result(source, f"""
        WITH s AS ({STAGED_RETURNS_SQL})
        SELECT lga, year, count(DISTINCT school_name) AS n FROM s
        WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year""")
    want = {(r.lga, r.year): r.n for r in exact.itertuples()}
    got = {(r.lga, r.year): r.schools_estimate
           for r in estimates.approx_distinct_schools_per_lga(spark, source).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= round(0.05 * n), key


@pytest.mark.parametrize("scale", ["medium_dir", "odd_dir"])
def test_ratio_quantile_estimates_within_rank_error(spark, request, scale):
    source = request.getfixturevalue(scale)
    values = duckdb_result(source, f"""
        WITH c AS ({CURRENT_RETURNS_SQL})
        SELECT lga, year, list(student_teacher_ratio ORDER BY student_teacher_ratio) AS v FROM c
        WHERE lga IS NOT NULL AND year IS NOT NULL AND student_teacher_ratio IS NOT NULL GROUP BY lga, year""")
    sorted_values = {(r.lga, r.year): list(r.v) for r in values.itertuples()}
    got = estimates.approx_ratio_quantiles_by_lga(spark, source).collect()
    assert len(got) == len(sorted_values)
    for r in got:
        vs = sorted_values[(r.lga, r.year)]
        n = len(vs)
        assert r.n == n
        for value, qq in ((r.median_ratio, 0.5), (r.p90_ratio, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            slack = max(1, 0.01 * n)
            assert ranks and any(abs(k - qq * n) <= slack for k in ranks), (r, qq)


def test_sample_size_and_membership(spark, medium_dir):
    raw = estimates.education_raw(spark, medium_dir)
    staged = estimates.stage_returns(raw)
    total = staged.count()
    fraction = 0.05
    sample = estimates.audit_sample(raw, fraction, seed=7)
    n = sample.count()
    assert abs(n - fraction * total) <= 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
    assert sample.exceptAll(staged.select(*estimates.AUDIT_COLUMNS)).count() == 0
    again = estimates.audit_sample(raw.repartition(5), fraction, seed=7)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    other = estimates.audit_sample(raw, fraction, seed=8)
    assert sorted(map(repr, other.collect())) != sorted(map(repr, sample.collect()))


def test_sample_splits_rows_that_tidying_makes_equal(spark, small_dir):
    row = estimates.education_raw(spark, small_dir).limit(1)
    padded = row.crossJoin(spark.range(400)).withColumn(
        "school_name", F.concat(F.lit("Hill School"), F.repeat(F.lit(" "), F.col("id").cast("int")))).drop("id")
    assert estimates.stage_returns(padded).distinct().count() == 1
    assert 120 < estimates.audit_sample(padded, 0.5, seed=7).count() < 280
    assert estimates.audit_sample(padded.unionAll(padded), 0.5, seed=7).count() == \
        estimates.audit_sample(padded, 0.5, seed=7).count()


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_fanout_names_match_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_same_rows(estimates.fanout_school_names(spark, source), duckdb_result(source, q.FANOUT_SCHOOL_NAMES_SQL))
