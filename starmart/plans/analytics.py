"""Planning figures over current school returns: summaries, ranks, trends and quantiles.

All of them start from ``returns.current_returns``. Per-LGA figures are ratios of
totals (sums first, one division last), built as partial-then-final aggregates, so a
hot LGA is combined map-side. Windows are partitioned by LGA-year or by school, whose
sizes are bounded by the schools of one LGA-year or the years of one school.
Quantiles are exact nearest-rank values found from per-value counts, which are
bounded by the distinct ratios of an LGA rather than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import safe_ratio
from starmart.plans.returns import SCHOOL, current_from_landing
from starmart.sources.landing import education_raw

LGA_YEAR = ["lga", "year"]


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _sum_where(value: str, cond: Column) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def _lga_years(current: DataFrame) -> DataFrame:
    return current.where(F.col("lga").isNotNull() & F.col("year").isNotNull())


def lga_year_summary(current: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Schools, pupils, teachers and ratios of totals per LGA and year, and per value of the columns ``within``."""
    keys = [*within, *LGA_YEAR]
    pupils_teachers = _both("enrollment_total", "teachers_total")
    female_pupils = _both("enrollment_female", "enrollment_total")
    female_teachers = _both("teachers_female", "teachers_total")
    agg = _lga_years(current).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("enrollment_total").alias("pupils"),
        F.sum("enrollment_female").alias("female_pupils"),
        F.sum("teachers_total").alias("teachers"),
        F.sum("teachers_female").alias("female_teachers"),
        F.sum("classrooms").alias("classrooms"),
        _sum_where("enrollment_total", pupils_teachers).alias("_p"),
        _sum_where("teachers_total", pupils_teachers).alias("_t"),
        _sum_where("enrollment_female", female_pupils).alias("_fp"),
        _sum_where("enrollment_total", female_pupils).alias("_fpt"),
        _sum_where("teachers_female", female_teachers).alias("_ft"),
        _sum_where("teachers_total", female_teachers).alias("_ftt"),
    )
    return agg.select(
        *keys, "schools", "pupils", "female_pupils", "teachers", "female_teachers", "classrooms",
        safe_ratio(F.col("_p"), F.col("_t")).alias("pupil_teacher_ratio"),
        (F.lit(100.0) * safe_ratio(F.col("_fp"), F.col("_fpt"))).alias("female_pupil_pct"),
        (F.lit(100.0) * safe_ratio(F.col("_ft"), F.col("_ftt"))).alias("female_teacher_pct"),
    )


def type_ownership_breakdown(current: DataFrame) -> DataFrame:
    """Schools, pupils, teachers and rooms per LGA, year, type and ownership."""
    groups = _lga_years(current).groupBy(*LGA_YEAR, "school_type", "ownership").agg(
        F.count(F.lit(1)).alias("schools"), F.sum("enrollment_total").alias("pupils"),
        F.sum("teachers_total").alias("teachers"), F.sum("classrooms").alias("classrooms"))
    lga_pupils = F.sum("pupils").over(Window.partitionBy(*LGA_YEAR))
    return groups.select(
        *LGA_YEAR, "school_type", "ownership", "schools", "pupils", "teachers", "classrooms",
        (F.lit(100.0) * safe_ratio(F.col("pupils"), lga_pupils)).alias("share_of_lga_pupils"))


def gender_parity(current: DataFrame) -> DataFrame:
    """Female-to-male ratios of pupils and teachers, and single-sex schools, per LGA and year."""
    pupils = _both("enrollment_female", "enrollment_male")
    teachers = _both("teachers_female", "teachers_male")
    single = (F.col("enrollment_total") > 0) & ((F.col("enrollment_male") == 0) | (F.col("enrollment_female") == 0))
    agg = _lga_years(current).groupBy(*LGA_YEAR).agg(
        _sum_where("enrollment_female", pupils).alias("_f"), _sum_where("enrollment_male", pupils).alias("_m"),
        _sum_where("teachers_female", teachers).alias("_tf"), _sum_where("teachers_male", teachers).alias("_tm"),
        F.count(F.when(F.coalesce(single, F.lit(False)), F.lit(1))).alias("single_sex_schools"))
    return agg.select(*LGA_YEAR, safe_ratio(F.col("_f"), F.col("_m")).alias("pupil_parity_index"),
                      safe_ratio(F.col("_tf"), F.col("_tm")).alias("teacher_parity_index"),
                      "single_sex_schools")


def ratio_rank(summary: DataFrame) -> DataFrame:
    """LGAs ranked within each year by pupil-teacher ratio, most strained first."""
    ranked = summary.where(F.col("pupil_teacher_ratio").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("pupil_teacher_ratio").desc())
    return ranked.select("year", "lga", "pupil_teacher_ratio", F.rank().over(w).cast("int").alias("rank"))


def top_schools(current: DataFrame, k: int = 3) -> DataFrame:
    """The k largest schools by enrolment per LGA and year."""
    rows = _lga_years(current).where(F.col("enrollment_total").isNotNull())
    w = Window.partitionBy(*LGA_YEAR).orderBy(
        F.col("enrollment_total").desc(), F.col("school_name").asc_nulls_last(),
        F.col("school_type").asc_nulls_last(), F.col("ownership").asc_nulls_last())
    return (rows.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select(*LGA_YEAR, "position", "school_name", "enrollment_total"))


def shortage_schools(current: DataFrame, max_ratio: float = 40) -> DataFrame:
    """Current returns whose staged pupil-teacher ratio exceeds ``max_ratio``."""
    return current.where(F.col("student_teacher_ratio") > F.lit(float(max_ratio))).select(
        "lga", "school_name", "school_type", "ownership", "year",
        "enrollment_total", "teachers_total", "student_teacher_ratio")


def crowding(current: DataFrame, max_per_room: float = 50) -> DataFrame:
    """Pupils per classroom and overcrowded schools per LGA and year."""
    both = _both("enrollment_total", "classrooms")
    crowded = (F.col("classrooms") > 0) & (
        F.col("enrollment_total").cast("double") / F.col("classrooms").cast("double") > F.lit(float(max_per_room)))
    agg = _lga_years(current).groupBy(*LGA_YEAR).agg(
        _sum_where("enrollment_total", both).alias("_p"), _sum_where("classrooms", both).alias("_c"),
        F.count(F.when(F.coalesce(crowded, F.lit(False)), F.lit(1))).alias("crowded_schools"),
        F.count(F.when(F.coalesce(F.col("classrooms") == 0, F.lit(True)), F.lit(1))).alias("schools_without_rooms"))
    return agg.select(*LGA_YEAR, safe_ratio(F.col("_p"), F.col("_c")).alias("pupils_per_classroom"),
                      "crowded_schools", "schools_without_rooms")


def school_year_pupils(current: DataFrame) -> DataFrame:
    """Pupils per school (lga, name, type, ownership) and year; NULL when all are NULL."""
    keyed = current.where(F.col("lga").isNotNull() & F.col("school_name").isNotNull() & F.col("year").isNotNull())
    return keyed.groupBy(*SCHOOL, "year").agg(F.sum("enrollment_total").alias("pupils"))


def enrolment_growth(current: DataFrame) -> DataFrame:
    """Each school's enrolment change from its previous reported year."""
    w = Window.partitionBy(*[F.col(c) for c in SCHOOL]).orderBy("year")
    pupils = school_year_pupils(current)
    with_prev = pupils.select("*", F.lag("year").over(w).alias("prev_year"),
                              F.lag("pupils").over(w).alias("prev_pupils"))
    change = F.col("pupils") - F.col("prev_pupils")
    return with_prev.where(F.col("prev_year").isNotNull()).select(
        *SCHOOL, "year", "prev_year", "pupils", "prev_pupils", change.alias("change"),
        (F.lit(100.0) * safe_ratio(change, F.col("prev_pupils"))).alias("pct_change"))


def nearest_rank_quantiles(df: DataFrame, keys: list[str], value: str,
                           quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest v with at least q*n values <= v.

    Each quantile is a fraction num/den, so its rank ceil(n*num/den) is exact integer
    arithmetic. Values are counted per distinct value first, so a group's work is
    bounded by its distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("*", F.sum("_c").over(w).alias("_cum"), F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    picks = []
    for name, (num, den) in quantiles.items():
        rank = F.floor((F.col("_n") * num + den - 1) / den)
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    out = cum.groupBy(*keys).agg(F.max("_n").alias("n"), *picks,
                                 F.min(value).alias("_min"), F.max(value).alias("_max"))
    return out


def ratio_quantiles(current: DataFrame, year: int = 2024) -> DataFrame:
    """Exact median and 90th percentile of staged ratios per LGA for one year."""
    rows = _lga_years(current).where(F.col("year") == year)
    q = nearest_rank_quantiles(rows, ["lga"], "student_teacher_ratio",
                               {"median_ratio": (1, 2), "p90_ratio": (9, 10)})
    return q.select("lga", F.col("n").cast("long"), "median_ratio", "p90_ratio",
                    F.col("_min").alias("min_ratio"), F.col("_max").alias("max_ratio"))


def school_trends(current: DataFrame) -> DataFrame:
    """Each school's reported years and last pupils, and its least-squares trend where it has 3+ years.

    Sums are exact 64-bit integers over years counted from the year 2000, so the fit does
    not lose precision to large year values.
    """
    pupils = school_year_pupils(current).where(F.col("pupils").isNotNull())
    x = (F.col("year") - F.lit(2000)).cast("long")
    y = F.col("pupils").cast("long")
    s = pupils.groupBy(*SCHOOL).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).cast("double").alias("syy_d"),
        F.max("year").alias("last_year"), F.max_by("pupils", "year").alias("last_pupils"))
    n = F.col("n").cast("double")
    sxx = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    sxy = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    syy = n * F.col("syy_d") - F.col("sy").cast("double") * F.col("sy").cast("double")
    slope = sxy / sxx
    mean_x = F.col("sx").cast("double") / n
    mean_y = F.col("sy").cast("double") / n
    next_x = (F.col("last_year") + 1 - 2000).cast("double")
    enough = F.col("n") >= 3
    return s.select(
        *SCHOOL, F.col("n").cast("long").alias("years"), "last_year", "last_pupils",
        F.when(enough, slope).alias("slope"),
        F.when(enough, mean_y + slope * (next_x - mean_x)).alias("projected_next"),
        F.when(enough & (syy != 0), (sxy * sxy) / (sxx * syy)).alias("r_squared"))


def enrolment_trend(current: DataFrame) -> DataFrame:
    """Least-squares enrolment slope per school over 3+ years, projected a year ahead."""
    return school_trends(current).where(F.col("years") >= 3).select(*SCHOOL, "years", "slope", "projected_next", "r_squared")


def lga_change(summary: DataFrame) -> DataFrame:
    """Year-on-year change of pupils and teachers per LGA."""
    prev = summary.select("lga", (F.col("year") + 1).alias("year"),
                          F.col("pupils").alias("prev_pupils"), F.col("teachers").alias("prev_teachers"))
    joined = summary.join(prev, ["lga", "year"])
    return joined.select(
        "lga", "year", "pupils", "prev_pupils",
        (F.lit(100.0) * safe_ratio(F.col("pupils") - F.col("prev_pupils"), F.col("prev_pupils"))).alias("pupils_change_pct"),
        "teachers", "prev_teachers",
        (F.lit(100.0) * safe_ratio(F.col("teachers") - F.col("prev_teachers"), F.col("prev_teachers"))).alias("teachers_change_pct"))


def teacher_gap(current: DataFrame, max_ratio: int = 40) -> DataFrame:
    """Teachers each LGA needs per year to bring its pupil-teacher ratio down to ``max_ratio``.

    Over returns reporting both pupils and teachers: teachers_needed is the smallest
    count with pupils / teachers_needed <= max_ratio (an exact integer ceiling), and
    teacher_gap how many are missing (0 when none). schools_over counts returns whose
    staged ratio exceeds the target.
    """
    both = _both("enrollment_total", "teachers_total")
    agg = _lga_years(current).groupBy(*LGA_YEAR).agg(
        _sum_where("enrollment_total", both).alias("pupils"),
        _sum_where("teachers_total", both).alias("teachers"),
        F.count(F.when(F.col("student_teacher_ratio") > F.lit(float(max_ratio)), F.lit(1))).alias("schools_over"))
    needed = F.floor((F.col("pupils") + F.lit(max_ratio - 1)) / F.lit(max_ratio)).cast("long")
    return agg.select(*LGA_YEAR, "pupils", "teachers", needed.alias("teachers_needed"),
                      F.greatest(needed - F.col("teachers"), F.lit(0)).cast("long").alias("teacher_gap"),
                      "schools_over")


SCHOOL_TYPES = {"primary": "Primary", "junior_secondary": "Junior Secondary", "senior_secondary": "Senior Secondary"}


def type_pivot(current: DataFrame) -> DataFrame:
    """Schools per LGA and year, one column per school type plus the rest."""
    known = F.col("school_type").isin(list(SCHOOL_TYPES.values()))
    return _lga_years(current).groupBy(*LGA_YEAR).agg(
        *[F.count(F.when(F.col("school_type") == v, F.lit(1))).alias(k) for k, v in SCHOOL_TYPES.items()],
        F.count(F.when(~F.coalesce(known, F.lit(False)), F.lit(1))).alias("other_type"))


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_from_landing(education_raw(spark, source_dir))


def education_lga_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per LGA and year: schools, pupils, teachers, ratio of totals and female shares."""
    return lga_year_summary(_current(spark, source_dir))


def education_type_ownership_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current returns per LGA, year, school type and ownership."""
    return type_ownership_breakdown(_current(spark, source_dir))


def gender_parity_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender parity of pupils and teachers per LGA and year."""
    return gender_parity(_current(spark, source_dir))


def lga_ratio_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """LGAs ranked within each year by pupil-teacher ratio."""
    return ratio_rank(lga_year_summary(_current(spark, source_dir)))


def top_schools_per_lga(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The largest schools by enrolment in each LGA and year."""
    return top_schools(_current(spark, source_dir), k)


def teacher_shortage_schools(spark: SparkSession, source_dir: str, max_ratio: float = 40) -> DataFrame:
    """Current returns above a pupil-teacher ratio threshold."""
    return shortage_schools(_current(spark, source_dir), max_ratio)


def classroom_crowding(spark: SparkSession, source_dir: str, max_per_room: float = 50) -> DataFrame:
    """Pupils per classroom and overcrowded schools per LGA and year."""
    return crowding(_current(spark, source_dir), max_per_room)


def enrolment_growth_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's year-on-year enrolment change."""
    return enrolment_growth(_current(spark, source_dir))


def ratio_quantiles_by_lga(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Exact median and 90th percentile of pupil-teacher ratios per LGA for one year."""
    return ratio_quantiles(_current(spark, source_dir), year)


def enrolment_trend_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares enrolment trend per school, projected one year ahead."""
    return enrolment_trend(_current(spark, source_dir))


def lga_enrolment_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change in pupils and teachers per LGA."""
    return lga_change(lga_year_summary(_current(spark, source_dir)))


def school_type_pivot_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools per LGA and year pivoted by school type."""
    return type_pivot(_current(spark, source_dir))


def teacher_gap_by_lga(spark: SparkSession, source_dir: str, max_ratio: int = 40) -> DataFrame:
    """Teachers missing per LGA and year against a target pupil-teacher ratio."""
    return teacher_gap(_current(spark, source_dir), max_ratio)
