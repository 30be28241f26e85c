"""Restated figures, shared-out posts and revenue forecasts."""

import heapq
import math
import random

import pytest

from compare import assert_same_rows, duckdb_result
from conftest import data_dir
from starmart.plans import allocation, analytics, budget, restatements, returns_sql, services_sql
from starmart.plans.education import stage_returns
from starmart.sources.landing import education_raw


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_restated_figures_match_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_same_rows(restatements.restated_lga_figures(spark, source), duckdb_result(source, returns_sql.RESTATED_LGA_FIGURES_SQL))


def test_a_snapshot_after_every_load_holds_the_current_figures(spark, small_dir):
    columns = ["lga", "year", "schools", "pupils", "teachers", "pupil_teacher_ratio"]
    staged = stage_returns(education_raw(spark, small_dir))
    last = restatements.restated_figures(staged, ["2020-01-01 00:00:00", "2100-01-01 00:00:00"]).where("year(snapshot) = 2100")
    assert_same_rows(last.select(*columns), analytics.education_lga_year_summary(spark, small_dir).select(*columns).toPandas())
    early = restatements.restated_figures(staged.where("loaded_at < timestamp'2022-01-01 00:00:00'"), ["2021-07-01 00:00:00"])
    assert_same_rows(early, restatements.restated_figures(staged, ["2021-07-01 00:00:00"]).toPandas())


def one_by_one(schools, percent):
    """New posts per school, given one at a time."""
    def names(s):
        return [(v is None, v or "") for v in s[:4]]
    heap = [((-math.inf, -s[4]) if not s[5] else (-s[4] / s[5], 0), names(s), k, 0) for k, s in enumerate(schools)]
    heapq.heapify(heap)
    given = [0] * len(schools)
    for _ in range(sum(s[5] for s in schools) * percent // 100):
        _, name, k, _ = heapq.heappop(heap)
        given[k] += 1
        heapq.heappush(heap, ((-schools[k][4] / (schools[k][5] + given[k]), 0), name, k, 0))
    return {(*s[:4], s[4], s[5], n) for s, n in zip(schools, given, strict=True) if n}


@pytest.mark.parametrize("percent", [0, 1, 5, 40, 300])
def test_posts_equal_those_given_one_by_one(spark, percent):
    draw = random.Random(percent)
    schools = [(draw.choice("AB"), f"School {k % 70}", draw.choice(["Primary", None]), str(k), draw.choice([20, 40, 60, 90, draw.randint(1, 900)]),
                draw.choice([0, 1, 2, 3, 10, draw.randint(1, 40)])) for k in range(150)]
    rows = spark.createDataFrame(schools, "lga string, school_name string, school_type string, ownership string, pupils long, teachers long")
    got = allocation.share_out(rows, percent).collect()
    assert {tuple(r)[:7] for r in got} == one_by_one(schools, percent)
    assert all(r.ratio_after == r.pupils / (r.teachers + r.new_posts) for r in got)
    assert all(r.ratio_before == (r.pupils / r.teachers if r.teachers else None) for r in got)


def test_posts_of_landed_schools(spark, small_dir):
    current = allocation.current_from_landing(education_raw(spark, small_dir))
    schools = [tuple(r) for r in allocation.school_staffing(current, 2024).collect()]
    assert {tuple(r)[:7] for r in allocation.teacher_allocation(spark, small_dir).collect()} == one_by_one(schools, 5)


def test_forecast_beats_repeating_last_year(spark):
    source = data_dir("sf0.1")
    got = budget.revenue_budget_forecast(spark, source).toPandas()
    known = duckdb_result(source, services_sql.REVENUE_MONTHLY_BY_LGA_SQL)
    known = known[known.year.notna() & known.total_revenue.notna() & ~known.revised]
    both = known[known.year == 2023].merge(known[known.year == 2024], on=["lga", "month_no"], suffixes=("_23", "_24"))
    found = both.merge(got[got.target_year == 2024], on=["lga", "month_no"])
    assert len(found) == len(both) >= 1000
    naive = (found.total_revenue_23 - found.total_revenue_24).abs().mean()
    assert (found.forecast - found.total_revenue_24).abs().mean() <= 0.8 * naive
    for target in (2024, 2025):
        assert set(got[got.target_year == target].lga) == set(known[known.year < target].lga)
    assert (got.groupby(["lga", "target_year"]).month_no.nunique() == 12).all() and got.forecast.notna().all()


def test_forecast_learns_months_and_survives_odd_figures(spark):
    # Made-up revenue: December doubles everywhere; one LGA has one month, one has only zeros.
    rows = [(f"L{k}", year, m, 100 * (k + 1) * (2 if m == 12 else 1), False) for k in range(20) for year in (2022, 2023) for m in range(1, 13)]
    rows += [("one", 2023, 12, 220, False), ("zero", 2023, 1, 0, False), ("sent twice", 2023, 1, 5, True), ("L0", None, 1, 5, False)]
    frame = spark.createDataFrame(rows, "lga string, year long, month_no int, total_revenue long, revised boolean")
    got = {(r.lga, r.month_no): r for r in budget.forecast_revenue(frame, [2024]).collect()}
    assert len(got) == 22 * 12
    assert got["L3", 12].forecast == pytest.approx(800, rel=0.1) and got["L3", 5].forecast == pytest.approx(400, rel=0.1)
    assert got["L3", 1].year_forecast == pytest.approx(sum(got["L3", m].forecast for m in range(1, 13)))
    assert got["one", 12].forecast == pytest.approx(220, rel=0.1) and got["one", 5].forecast == pytest.approx(110, rel=0.15)
    assert {got["zero", m].forecast for m in range(1, 13)} == {0.0}
