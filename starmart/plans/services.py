"""Health-facility and revenue returns: staging, quarantine, summaries and the scorecard.

Each source is tidied and reduced to one row per LGA (and year or month) before any
combination, so nothing fans out: the scorecard and the staff-revenue comparison
join per-LGA totals, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import add_nulls_as_zero, safe_ratio
from starmart.functions.text import canonical_lga, month_name, month_number, strip, title_case
from starmart.plans.returns import broken_rules, current_from_landing
from starmart.sources.landing import REVENUE_COLUMNS, education_raw, health_raw, revenue_raw

# Facility types written in their standard spelling, keyed by their lower-case form.
FACILITY_TYPES = {"hospital": "Hospital", "phc": "PHC", "clinic": "Clinic"}
HEALTH_STAGED = ["lga", "facility_name", "facility_type", "ownership", "doctors", "nurses",
                 "bed_capacity", "year", "health_staff"]
REVENUE_STAGED = ["lga", "year", "month", "month_no", "igr_collected", "federal_allocation",
                  "total_revenue", "total_matches"]


def stage_health(raw: DataFrame) -> DataFrame:
    """Tidied facility returns without exact repeats, with total health staff."""
    kind = strip("facility_type")
    standard = None
    for lower, spelled in FACILITY_TYPES.items():
        cond = F.lower(kind) == lower
        standard = F.when(cond, F.lit(spelled)) if standard is None else standard.when(cond, F.lit(spelled))
    tidy = raw.select(
        title_case(strip("lga")).alias("lga"), strip("facility_name").alias("facility_name"),
        standard.otherwise(kind).alias("facility_type"), strip("ownership").alias("ownership"),
        "doctors", "nurses", "bed_capacity", "year")
    return tidy.dropDuplicates().withColumn(
        "health_staff", add_nulls_as_zero(F.col("doctors"), F.col("nurses")).cast("long")).select(*HEALTH_STAGED)


def stage_revenue(raw: DataFrame) -> DataFrame:
    """Tidied monthly revenue returns with valid months, without exact repeats."""
    number = month_number("month")
    tidy = raw.select(
        canonical_lga("lga").alias("lga"), "year", number.alias("month_no"),
        "igr_collected", "federal_allocation", "total_revenue")
    kept = tidy.where(F.col("lga").isNotNull() & F.col("month_no").isNotNull())
    return kept.withColumn("month", month_name(F.col("month_no"))).withColumn(
        "total_matches", F.col("total_revenue") == F.col("igr_collected") + F.col("federal_allocation")
    ).select(*REVENUE_STAGED).dropDuplicates()


def revenue_rules() -> list[tuple[str, Column]]:
    """Rules a landed revenue row must meet, in reporting order."""
    amounts = ["igr_collected", "federal_allocation", "total_revenue"]
    any_null = F.col(amounts[0]).isNull() | F.col(amounts[1]).isNull() | F.col(amounts[2]).isNull()
    negative = None
    for a in amounts:
        term = F.coalesce(F.col(a) < 0, F.lit(False))
        negative = term if negative is None else negative | term
    return [
        ("null_lga", canonical_lga("lga").isNull()),
        ("bad_month", month_number("month").isNull()),
        ("null_amount", any_null),
        ("total_mismatch", F.coalesce(
            F.col("total_revenue") != F.col("igr_collected") + F.col("federal_allocation"), F.lit(False))),
        ("negative", negative),
    ]


def invalid_revenue(raw: DataFrame) -> DataFrame:
    """Landed revenue rows breaking a rule, unchanged, with the rules they break."""
    flagged = raw.select(*REVENUE_COLUMNS, broken_rules(revenue_rules()).alias("rules"))
    return flagged.where(F.size("rules") > 0)


def health_capacity(staged: DataFrame) -> DataFrame:
    """Facilities by type, staff and beds per LGA and year."""
    rows = staged.where(F.col("lga").isNotNull() & F.col("year").isNotNull())
    agg = rows.groupBy("lga", "year").agg(
        F.count(F.lit(1)).alias("facilities"),
        *[F.count(F.when(F.col("facility_type") == v, F.lit(1))).alias(k)
          for k, v in (("hospitals", "Hospital"), ("phcs", "PHC"), ("clinics", "Clinic"))],
        F.sum("doctors").alias("doctors"), F.sum("nurses").alias("nurses"),
        F.sum("bed_capacity").alias("beds"), F.sum("health_staff").alias("health_staff"))
    return agg.select("lga", "year", "facilities", "hospitals", "phcs", "clinics", "doctors", "nurses",
                      "beds", "health_staff", safe_ratio(F.col("beds"), F.col("facilities")).alias("beds_per_facility"))


def revenue_monthly(staged: DataFrame) -> DataFrame:
    """Revenue per LGA and month, flagging months sent more than once with other figures."""
    agg = staged.groupBy("lga", "year", "month_no").agg(
        F.first("month").alias("month"), F.count(F.lit(1)).alias("rows"),
        F.sum("igr_collected").alias("igr_collected"), F.sum("federal_allocation").alias("federal_allocation"),
        F.sum("total_revenue").alias("total_revenue"))
    return agg.select("lga", "year", "month_no", "month", "rows", "igr_collected", "federal_allocation",
                      "total_revenue", (F.col("rows") > 1).alias("revised"))


def revenue_ytd(monthly: DataFrame) -> DataFrame:
    """Running year-to-date revenue per LGA by month."""
    w = Window.partitionBy("lga", "year").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("lga", "year", "month_no", "total_revenue",
                          F.sum("total_revenue").over(w).alias("ytd_total"),
                          F.count(F.lit(1)).over(w).alias("months_reported_ytd"))


def igr_share(staged: DataFrame) -> DataFrame:
    """Share of internally generated revenue per LGA and year, and months reported."""
    both = F.col("igr_collected").isNotNull() & F.col("total_revenue").isNotNull()
    agg = staged.groupBy("lga", "year").agg(
        F.sum(F.when(both, F.col("igr_collected"))).alias("_igr"),
        F.sum(F.when(both, F.col("total_revenue"))).alias("_total"),
        F.countDistinct("month_no").alias("months_reported"))
    return agg.select("lga", "year", (F.lit(100.0) * safe_ratio(F.col("_igr"), F.col("_total"))).alias("igr_share_pct"),
                      "months_reported", (F.lit(12) - F.col("months_reported")).alias("months_missing"))


def staff_vs_revenue(health: DataFrame, revenue: DataFrame, year: int = 2024) -> DataFrame:
    """Health staff against revenue per LGA for a year, each source totalled first."""
    staff = (health.where((F.col("year") == year) & F.col("lga").isNotNull())
             .groupBy("lga").agg(F.sum("health_staff").alias("health_staff")))
    money = (revenue.where(F.col("year") == year).groupBy("lga")
             .agg((F.sum("total_revenue") / F.lit(1e9)).alias("revenue_billions")))
    joined = staff.join(money, "lga")
    return (joined.select("lga", "health_staff", "revenue_billions",
                          safe_ratio(F.col("health_staff"), F.col("revenue_billions")).alias("staff_per_billion"))
            .orderBy(F.col("health_staff").asc(), F.col("lga").asc()))


def scorecard(current: DataFrame, health: DataFrame, revenue: DataFrame, year: int = 2024) -> DataFrame:
    """One row per LGA for a year combining per-LGA totals of the three sources."""
    edu = (current.where((F.col("year") == year) & F.col("lga").isNotNull()).groupBy("lga")
           .agg(F.count(F.lit(1)).alias("schools"), F.sum("enrollment_total").alias("pupils"),
                F.sum("teachers_total").alias("teachers")))
    hea = (health.where((F.col("year") == year) & F.col("lga").isNotNull()).groupBy("lga")
           .agg(F.count(F.lit(1)).alias("facilities"), F.sum("doctors").alias("doctors"),
                F.sum("nurses").alias("nurses"), F.sum("bed_capacity").alias("beds")))
    rev = (revenue.where(F.col("year") == year).groupBy("lga")
           .agg(F.count(F.lit(1)).alias("_revenue_rows"), F.sum("total_revenue").alias("total_revenue"),
                F.sum("igr_collected").alias("igr_collected")))
    joined = edu.join(hea, "lga", "full").join(rev, "lga", "full")
    return joined.select(
        "lga", F.lit(year).cast("long").alias("year"),
        F.coalesce("schools", F.lit(0)).alias("schools"), "pupils", "teachers",
        F.coalesce("facilities", F.lit(0)).alias("facilities"), "doctors", "nurses", "beds",
        "total_revenue", "igr_collected",
        safe_ratio(F.col("pupils"), F.col("teachers")).alias("pupils_per_teacher"),
        safe_ratio(F.col("total_revenue"), F.col("pupils")).alias("revenue_per_pupil"))


def conflicting_health(staged: DataFrame) -> DataFrame:
    """Facility-years reported more than once with different figures."""
    key = ["lga", "facility_name", "year"]
    rows = staged.where(F.col("lga").isNotNull() & F.col("facility_name").isNotNull() & F.col("year").isNotNull())
    versions = rows.groupBy(*key, "facility_type", "ownership", "doctors", "nurses", "bed_capacity").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("versions") > 1))


def health_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned health-facility returns."""
    return stage_health(health_raw(spark, source_dir))


def revenue_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned monthly revenue returns."""
    return stage_revenue(revenue_raw(spark, source_dir))


def invalid_revenue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed revenue rows breaking basic rules."""
    return invalid_revenue(revenue_raw(spark, source_dir))


def health_capacity_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health-facility capacity per LGA and year."""
    return health_capacity(health_staging(spark, source_dir))


def revenue_monthly_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per LGA and month."""
    return revenue_monthly(revenue_staging(spark, source_dir))


def revenue_ytd_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running year-to-date revenue per LGA."""
    return revenue_ytd(revenue_monthly(revenue_staging(spark, source_dir)))


def igr_share_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of internally generated revenue per LGA and year."""
    return igr_share(revenue_staging(spark, source_dir))


def staff_vs_revenue_by_lga(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Health staff against revenue per LGA, each source totalled first."""
    return staff_vs_revenue(health_staging(spark, source_dir), revenue_staging(spark, source_dir), year)


def lga_scorecard(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Education, health and revenue figures per LGA for a year."""
    current = current_from_landing(education_raw(spark, source_dir))
    return scorecard(current, health_staging(spark, source_dir), revenue_staging(spark, source_dir), year)


def conflicting_health_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility-years reported with different figures."""
    return conflicting_health(health_staging(spark, source_dir))
