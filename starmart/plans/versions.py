"""The education mart for all years, each return tied to the version of its school valid that year.

The default education fact matches schools by name alone and so repeats rows. Here the school
dimension is the history of each school's type and ownership, and a return belongs to exactly
one version of its own school.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.plans.education import KPI_COLUMNS
from starmart.plans.returns import attribute_history, current_from_landing
from starmart.session import checkpoint_root, scratch_name, scratch_path
from starmart.sources.catalog import Layers
from starmart.sources.landing import education_raw

_VERSION = ["lga", "school_name", "valid_from_year"]
FACT_COLUMNS = ["school_key", "lga", "school_name", "year", "valid_from_year", "school_type", "ownership",
                "enrollment_total", "teachers_total", "classrooms", *KPI_COLUMNS]
_DIMENSION_TYPES = ("school_key BIGINT NOT NULL, lga STRING, school_name STRING, valid_from_year BIGINT, valid_to_year BIGINT, "
                    "school_type STRING, ownership STRING, is_current BOOLEAN")
_FACT_TYPES = ("school_key BIGINT NOT NULL, lga STRING, school_name STRING, valid_from_year BIGINT, school_type STRING, "
               "ownership STRING, enrollment_total BIGINT, teachers_total BIGINT, classrooms BIGINT, "
               + ", ".join(f"{c} DOUBLE" for c in KPI_COLUMNS) + ", year BIGINT")


def versioned_schools(current: DataFrame) -> DataFrame:
    """The history of every school with a key per version."""
    return number_rows(attribute_history(current), [F.asc(c) for c in _VERSION], "school_key")


def versioned_fact(current: DataFrame, schools: DataFrame) -> DataFrame:
    """Current returns with the key and attributes of their school's version; a return without one stops the load."""
    versions = schools.select("school_key", "lga", "school_name", "valid_from_year", "valid_to_year", "school_type", "ownership")
    returns = current.drop("school_type", "ownership").alias("r")
    joined = returns.join(versions.alias("v"), (F.col("r.lga") == F.col("v.lga")) & (F.col("r.school_name") == F.col("v.school_name"))
                          & F.col("r.year").between(F.col("v.valid_from_year"), F.col("v.valid_to_year")), "left")
    missing = F.raise_error(F.concat(F.lit("no version of school "), "r.school_name", F.lit(" for "), F.col("r.year").cast("string")))
    key = F.when(F.col("school_key").isNull(), missing.cast("long")).otherwise(F.col("school_key"))
    own = ("lga", "school_name", "year")
    return joined.select(key.alias("school_key"), *[F.col(f"r.{c}") if c in own else F.col(c) for c in FACT_COLUMNS[1:]])


class VersionedWarehouse:
    """The versioned school dimension and its fact, partitioned by year."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "starmart_versions"):
        self.layers = Layers(spark, root, prefix)

    def build(self, current: DataFrame) -> None:
        self.layers.replace("dwh", "dim_school", _DIMENSION_TYPES, versioned_schools(current))
        self.load_fact(current)

    def load_fact(self, current: DataFrame) -> None:
        """Load the fact against the dimension as it stands."""
        self.layers.replace("dwh", "fact_education", _FACT_TYPES, versioned_fact(current, self.layers.table("dwh", "dim_school")),
                            partitioned_by="year")

    def facts(self) -> DataFrame:
        return self.layers.table("dwh", "fact_education").select(*FACT_COLUMNS)


def versioned_education_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current return of every year with the version of its school."""
    checkpoint_root(spark)
    wh = VersionedWarehouse(spark, scratch_path(spark, "versioned-mart"), scratch_name("versions"))
    wh.build(current_from_landing(education_raw(spark, source_dir)).checkpoint())
    return wh.facts()
