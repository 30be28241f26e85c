"""Wrongly delivered files withdrawn, so that the returns they replaced stand again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.returns import RETURN_KEY
from starmart.plans.warehouse import EducationWarehouse
from starmart.session import checkpoint_root, scratch_name, scratch_path
from starmart.sources.landing import education_raw


def corrections_of_2023() -> Column:
    """The files withdrawn by default: corrections delivered with the returns of 2023."""
    return F.col("source_file").startswith("returns/2023/") & F.col("source_file").contains("/correction_")


def _figures(current: DataFrame, when: str) -> DataFrame:
    """Rows, pupils and teachers of each school-year."""
    return current.groupBy(*RETURN_KEY).agg(
        F.count(F.lit(1)).alias(f"rows_{when}"), F.sum("enrollment_total").alias(f"pupils_{when}"),
        F.sum("teachers_total").alias(f"teachers_{when}"))


def withdraw(wh: EducationWarehouse, chosen: Column) -> DataFrame:
    """Withdraw the landed files that ``chosen`` holds for; the school-years that change, before and after.

    Withdrawing them again changes nothing and gives no rows.
    """
    checkpoint_root(wh.spark)
    current = wh.layers.table("staging", "current_returns")
    changed = current.where(chosen).select(*RETURN_KEY).distinct()
    before = _figures(current.join(changed, RETURN_KEY, "left_semi"), "before").checkpoint()
    wh.withdraw(wh.landing().where(chosen).select("source_file").distinct())
    after = _figures(wh.layers.table("staging", "current_returns"), "after")
    return before.join(after, RETURN_KEY, "left").select(
        *RETURN_KEY, "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "pupils_before", "pupils_after", "teachers_before", "teachers_after")


def withdraw_landed_files(spark: SparkSession, source_dir: str, chosen: Column | None = None) -> DataFrame:
    """School-years whose current returns change when files are withdrawn, with their figures before and after."""
    wh = EducationWarehouse(spark, scratch_path(spark, "withdrawals"), prefix=scratch_name("withdrawals"))
    wh.seed_landing(education_raw(spark, source_dir))
    wh.stage()
    return withdraw(wh, corrections_of_2023() if chosen is None else chosen)
