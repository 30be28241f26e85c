"""Readers of the landing tables: one Parquet dataset per source, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed school return, in landing order.
EDUCATION_COLUMNS = [
    "lga", "school_name", "school_type", "ownership",
    "enrollment_total", "enrollment_male", "enrollment_female",
    "teachers_total", "teachers_male", "teachers_female",
    "classrooms", "year", "source_file", "loaded_at",
]
EDUCATION_COUNTS = [
    "enrollment_total", "enrollment_male", "enrollment_female",
    "teachers_total", "teachers_male", "teachers_female", "classrooms", "year",
]
EDUCATION_SCHEMA = (
    "lga STRING, school_name STRING, school_type STRING, ownership STRING, "
    "enrollment_total BIGINT, enrollment_male BIGINT, enrollment_female BIGINT, "
    "teachers_total BIGINT, teachers_male BIGINT, teachers_female BIGINT, "
    "classrooms BIGINT, year BIGINT, source_file STRING, loaded_at TIMESTAMP"
)
HEALTH_COLUMNS = ["lga", "facility_name", "facility_type", "ownership",
                  "doctors", "nurses", "bed_capacity", "year"]
REVENUE_COLUMNS = ["lga", "month", "igr_collected", "federal_allocation", "total_revenue", "year"]
UPLOAD_COLUMNS = ["file_name", "line_no", "line"]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that arrives in fewer splits than the cluster has cores.

    For jobs whose heavy per-row work (text parsing, tidying) runs before their first
    shuffle; large inputs already have enough splits and pass unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def table_path(source_dir: str, name: str) -> str:
    """Where the landing table ``name`` lies under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def education_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "education_raw").select(*EDUCATION_COLUMNS)


def health_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "health_raw").select(*HEALTH_COLUMNS)


def revenue_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "revenue_raw").select(*REVENUE_COLUMNS)


def education_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "education_uploads").select(*UPLOAD_COLUMNS)
