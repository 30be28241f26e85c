"""Cheap estimates at scale, the audit sample, and the name fan-out diagnostic.

``approx_distinct_schools`` uses theta sketches, merged partially per partition, so no
group's names are gathered in one place. A sketch holds up to 2^14 names and is exact
until it is full, so small groups are counted exactly in the same single pass.
``approx_ratio_quantiles`` uses Spark's mergeable quantile sketch
(``percentile_approx``) whose rank error is n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.education import EducationMart, stage_returns
from starmart.plans.returns import current_from_landing
from starmart.sources.landing import EDUCATION_COLUMNS, education_raw

# Logarithm of the names a sketch holds: its standard error beyond them is below 1%.
SKETCH_SIZE_LOG2 = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_schools(staged: DataFrame) -> DataFrame:
    """Estimated distinct school names per LGA and year; exact for small groups."""
    rows = staged.where(F.col("lga").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("lga", "year").agg(F.coalesce(
        F.theta_sketch_estimate(F.theta_sketch_agg("school_name", SKETCH_SIZE_LOG2)), F.lit(0)).alias("schools_estimate"))


def approx_ratio_quantiles(current: DataFrame) -> DataFrame:
    """Estimated median and 90th-percentile staged ratio per LGA and year."""
    rows = current.where(F.col("lga").isNotNull() & F.col("year").isNotNull()
                         & F.col("student_teacher_ratio").isNotNull())
    q = rows.groupBy("lga", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("student_teacher_ratio", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return q.select("lga", "year", "n", F.col("_q")[0].alias("median_ratio"), F.col("_q")[1].alias("p90_ratio"))


AUDIT_COLUMNS = ["lga", "school_name", "year", "source_file", "enrollment_total", "teachers_total",
                 "student_teacher_ratio"]


def audit_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Staged rows, each kept with probability ``fraction`` by a seeded hash of its landing row.

    Landing rows that only become equal when tidied are drawn independently, while exact
    repeats, which staging removes, share one draw. Partitioning and row order play no
    part, so a recomputed task (or a rerun) draws exactly the same sample.
    """
    landed = [F.col(c) for c in EDUCATION_COLUMNS]
    unit = F.pmod(F.xxhash64(F.lit(seed), *landed), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return stage_returns(raw.where(unit < F.lit(float(fraction)))).select(*AUDIT_COLUMNS)


def name_fanout(dim_school: DataFrame, staged: DataFrame) -> DataFrame:
    """School names held by several school-dimension rows, and the fact rows they add."""
    shared = dim_school.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("dim_rows"), F.countDistinct("lga_name").alias("lgas")).where(F.col("dim_rows") > 1)
    staged_counts = staged.groupBy("school_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = shared.join(staged_counts, shared["school_name"].eqNullSafe(staged_counts["school_name"]), "left")
    rows = F.coalesce(F.col("staged_rows"), F.lit(0))
    return joined.select(shared["school_name"], "dim_rows", "lgas", rows.alias("staged_rows"),
                         (rows * (F.col("dim_rows") - 1)).alias("extra_fact_rows"))


def approx_distinct_schools_per_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct school names per LGA and year."""
    return approx_distinct_schools(stage_returns(education_raw(spark, source_dir)))


def approx_ratio_quantiles_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated ratio quantiles per LGA and year."""
    return approx_ratio_quantiles(current_from_landing(education_raw(spark, source_dir)))


def sampled_return_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                         seed: int = 20240101) -> DataFrame:
    """A random sample of staged returns for field audit."""
    return audit_sample(education_raw(spark, source_dir), fraction, seed)


def fanout_school_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """School names that multiply education fact rows."""
    mart = EducationMart(education_raw(spark, source_dir))
    return name_fanout(mart.dim_school, mart.staged)
