"""Monthly revenue expected in coming years, from each LGA's level and the months' pattern.

An LGA's level is its mean monthly revenue, recent years counting more. A month's effect is
how far revenue departs from the level in that month: first over all LGAs, then in the LGA
itself. The LGA's own effect rests on one figure per year, so it is drawn towards none until
several years agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.services import revenue_monthly_by_lga

# How much a year counts against the one after it.
YEAR_WEIGHT = 0.5
# Years of figures without any effect that an LGA's own months are averaged with.
OWN_MONTH_YEARS = 6
TARGET_YEARS = (2024, 2025)


def _effect(total: Column, count: Column, prior: float) -> Column:
    """A mean effect, averaged with ``prior`` figures that have none; 1 when it says nothing usable."""
    effect = (total + prior) / (count + prior)
    return F.coalesce(F.when(effect > 0, effect), F.lit(1.0))


def _levels(history: DataFrame, revenue: Column) -> DataFrame:
    """Mean monthly revenue per target year and LGA."""
    return history.groupBy("target_year", "lga").agg((F.sum(F.col("weight") * revenue) / F.sum("weight")).alias("level"))


def forecast_revenue(monthly: DataFrame, target_years: Sequence[int] = TARGET_YEARS) -> DataFrame:
    """Revenue expected per target year, LGA with earlier figures, and month.

    Months sent more than once with different figures are left out, as their total counts every
    version. Only years before a target year inform its forecast.
    """
    known = monthly.where("year is not null and total_revenue is not null and not revised").select(
        "lga", "year", "month_no", F.col("total_revenue").cast("double").alias("revenue"))
    targets = F.array(*[F.lit(int(year)).cast("long") for year in sorted(set(target_years))])
    history = known.withColumn("target_year", F.explode(targets)).where("year < target_year").withColumn(
        "weight", F.pow(F.lit(YEAR_WEIGHT), F.col("target_year") - F.col("year")))
    first = _levels(history, F.col("revenue"))
    relative = history.join(first, ["target_year", "lga"]).withColumn("relative", F.try_divide("revenue", "level"))
    # At most twelve rows per target year.
    shared = relative.groupBy("target_year", "month_no").agg(F.sum("relative").alias("total"), F.count("relative").alias("n")).select(
        "target_year", "month_no", _effect(F.col("total"), F.col("n"), 1).alias("shared"))
    levelled = history.join(F.broadcast(shared), ["target_year", "month_no"]).withColumn("revenue", F.col("revenue") / F.col("shared"))
    levels = _levels(levelled, F.col("revenue"))
    own = levelled.join(levels, ["target_year", "lga"]).groupBy("target_year", "lga", "month_no").agg(
        F.sum(F.try_divide("revenue", "level")).alias("total"), F.count(F.try_divide("revenue", "level")).alias("n"))
    expected = (levels.withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(12))))
                .join(F.broadcast(shared), ["target_year", "month_no"], "left").join(own, ["target_year", "lga", "month_no"], "left")
                .withColumn("forecast", F.col("level") * F.coalesce("shared", F.lit(1.0)) * _effect(F.col("total"), F.col("n"), OWN_MONTH_YEARS)))
    yearly = expected.groupBy("target_year", "lga").agg(
        F.sum("forecast").alias("year_forecast"), F.collect_list(F.struct("month_no", "forecast")).alias("months"))
    return yearly.select("lga", "target_year", "year_forecast", F.inline("months")).select(
        "lga", "target_year", "month_no", "forecast", "year_forecast")


def revenue_budget_forecast(spark: SparkSession, source_dir: str, target_years: Sequence[int] = TARGET_YEARS) -> DataFrame:
    """Revenue expected per LGA and month, for a year held out and the budget year."""
    return forecast_revenue(revenue_monthly_by_lga(spark, source_dir), target_years)
