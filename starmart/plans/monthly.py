"""The metrics mart for every reported month: one fact row per LGA and month.

Schools and facilities report once a year and revenue once a month. Each source is reduced to
the LGA and its own period first; yearly figures then stand in every reported month of their
year. The fact table is partitioned by month, so a month can be loaded again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import month_name
from starmart.operators.keys import broadcast_if_small, number_rows
from starmart.operators.quality import assert_no_violations, key_problems
from starmart.plans.returns import current_from_landing
from starmart.plans.services import revenue_monthly, stage_health, stage_revenue
from starmart.session import scratch_name, scratch_path
from starmart.sources.catalog import Layers
from starmart.sources.landing import education_raw, health_raw, revenue_raw

FACT_COLUMNS = ["lga_name", "year_month", "year", "month_no", "enrollment_total", "teachers_total", "doctors", "nurses", "total_revenue"]
_FACT_TYPES = ("lga_name STRING, year BIGINT, month_no INT, enrollment_total BIGINT, teachers_total BIGINT, "
               "doctors BIGINT, nurses BIGINT, total_revenue BIGINT, year_month STRING")
_PERIOD_TYPES = "date_key BIGINT NOT NULL, year BIGINT, month_no INT, month VARCHAR(20), year_month VARCHAR(10)"


def reported_periods(monthly: DataFrame) -> DataFrame:
    """The period dimension: every month that any LGA has reported revenue for, keyed in time order."""
    months = monthly.where("year is not null").select("year", "month_no").distinct()
    keyed = number_rows(months, [F.asc("year"), F.asc("month_no")], "date_key")
    return keyed.select("date_key", "year", "month_no", month_name(F.col("month_no")).alias("month"),
                        F.format_string("%04d-%02d", "year", "month_no").alias("year_month"))


def monthly_fact(current: DataFrame, health: DataFrame, monthly: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per period and LGA with revenue in that month, or schools or facilities in that year."""
    schools = current.where("lga is not null").groupBy("lga", "year").agg(
        F.sum("enrollment_total").alias("enrollment_total"), F.sum("teachers_total").alias("teachers_total"))
    facilities = health.where("lga is not null").groupBy("lga", "year").agg(F.sum("doctors").alias("doctors"), F.sum("nurses").alias("nurses"))
    months = broadcast_if_small(periods.select("year", "month_no", "year_month"))
    yearly = schools.join(facilities, ["lga", "year"], "full").join(months, "year")
    revenue = monthly.where("lga is not null").select("lga", "year", "month_no", "total_revenue").join(months, ["year", "month_no"])
    return yearly.join(revenue, ["lga", "year", "month_no", "year_month"], "full").select(
        F.col("lga").alias("lga_name"), *FACT_COLUMNS[1:])


class MonthlyWarehouse:
    """The monthly mart's tables, built from the three landed sources of one folder."""

    def __init__(self, spark: SparkSession, root: str, source_dir: str, prefix: str = "starmart_monthly"):
        self.spark = spark
        self.layers = Layers(spark, root, prefix)
        self.current = current_from_landing(education_raw(spark, source_dir))
        self.health = stage_health(health_raw(spark, source_dir))
        self.monthly = revenue_monthly(stage_revenue(revenue_raw(spark, source_dir)))

    def _load_periods(self) -> DataFrame:
        periods = reported_periods(self.monthly)
        assert_no_violations(key_problems(periods, "dim_date", "year_month"))
        self.layers.replace("dwh", "dim_date", _PERIOD_TYPES, periods)
        return self.layers.table("dwh", "dim_date")

    def build(self) -> None:
        """Load the period dimension and every month's facts, in place of what was there."""
        facts = monthly_fact(self.current, self.health, self.monthly, self._load_periods())
        self.layers.replace("dwh", "fact_monthly", _FACT_TYPES, facts, partitioned_by="year_month")

    def reload(self, year_month: str) -> None:
        """Load one month again, such as '2024-01'; other months' files stay as they are.

        A month that nobody reports any more is left without rows.
        """
        period = self._load_periods().where(F.col("year_month") == year_month)
        facts = monthly_fact(self.current.where(F.col("year") == int(year_month[:-3])), self.health, self.monthly, period)
        self.layers.replace_partition("dwh", "fact_monthly", _FACT_TYPES, facts, {"year_month": year_month})

    def facts(self) -> DataFrame:
        return self.layers.table("dwh", "fact_monthly").select(*FACT_COLUMNS)


def monthly_metrics_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metrics mart over all reported months: pupils, staff and revenue per LGA and month."""
    wh = MonthlyWarehouse(spark, scratch_path(spark, "monthly-mart"), source_dir, scratch_name("monthly"))
    wh.build()
    return wh.facts()
