"""Cleaned and failing rows of the landed sources, written to tables that SQL can name.

Each job replaces one table of the staging layer and returns its rows: cleaned returns for
later jobs to build on, or rows that break a rule, set aside for someone to look into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import returns, services
from starmart.session import scratch_name, scratch_path
from starmart.sources.catalog import Layers


def _published(table: str, rows: DataFrame, layers: Layers | None) -> DataFrame:
    """``rows`` as written to ``table``; without ``layers``, under a fresh name in the scratch folder."""
    spark = rows.sparkSession
    layers = layers or Layers(spark, scratch_path(spark, table), scratch_name("screening"))
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    layers.replace("staging", table, columns, rows)
    return layers.table("staging", table)


def health_staging(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Write the cleaned health-facility returns to ``health_returns``."""
    return _published("health_returns", services.health_staging(spark, source_dir), layers)


def revenue_staging(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Write the cleaned monthly revenue returns to ``revenue_returns``."""
    return _published("revenue_returns", services.revenue_staging(spark, source_dir), layers)


def invalid_school_returns(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Write the school returns that break a rule to ``quarantined_school_returns``."""
    return _published("quarantined_school_returns", returns.invalid_school_returns(spark, source_dir), layers)


def invalid_revenue_rows(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Write the revenue rows that break a rule to ``quarantined_revenue_rows``."""
    return _published("quarantined_revenue_rows", services.invalid_revenue_rows(spark, source_dir), layers)
