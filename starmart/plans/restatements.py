"""School figures as they stood at publication dates, and how later loads restated them.

A version of a return stands from its load until the next load of the same school-year. Each
is therefore counted at the dates in between, and all dates come from one pass over the
returns. A load that arrives later than a date cannot change the figures of that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import dealt_by
from starmart.plans.analytics import lga_year_summary
from starmart.plans.returns import RETURN_KEY, keyed_returns
from starmart.plans.education import STAGED_COLUMNS, add_kpis, tidy_returns
from starmart.sources.landing import education_raw

# Yearly publication dates, UTC.
PUBLICATION_DATES = tuple(f"{year}-07-01 00:00:00" for year in range(2019, 2027))


def standing_returns(staged: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Each distinct staged return once per snapshot (UTC) at which it was the current one.

    ``_number`` is the snapshot's place in time. ``staged`` may hold repeats.
    """
    moments = F.array(*[F.struct(F.lit(k).alias("_number"), F.lit(f"{moment}Z").cast("timestamp").alias("snapshot"))
                        for k, moment in enumerate(sorted(set(snapshots)))])
    later = Window.partitionBy(*RETURN_KEY).orderBy(F.unix_micros("loaded_at")).rangeBetween(1, Window.unboundedFollowing)
    versions = keyed_returns(staged).dropDuplicates().withColumn("_replaced_at", F.min("loaded_at").over(later))
    stands = F.filter(moments, lambda m: (F.col("loaded_at") < m.snapshot)
                      & (F.col("_replaced_at").isNull() | (F.col("_replaced_at") >= m.snapshot)))
    return versions.select("*", F.inline(stands)).drop("_replaced_at")


def restated_figures(staged: DataFrame, snapshots: Sequence[str] = PUBLICATION_DATES) -> DataFrame:
    """Schools, pupils and teachers per snapshot, LGA and year, and the change in pupils since the snapshot before."""
    figures = lga_year_summary(standing_returns(staged, snapshots), ["_number", "snapshot"])
    before = figures.select((F.col("_number") + 1).alias("_number"), "lga", "year", F.col("pupils").alias("_before"))
    return figures.join(before, ["_number", "lga", "year"], "left").select(
        "snapshot", "lga", "year", "schools", "pupils", "teachers", "pupil_teacher_ratio",
        (F.col("pupils") - F.col("_before")).alias("pupils_restated"))


def restated_lga_figures(spark: SparkSession, source_dir: str, snapshots: Sequence[str] = PUBLICATION_DATES) -> DataFrame:
    """Each LGA's school figures as known at every publication date."""
    raw = education_raw(spark, source_dir)
    # Repeats are removed after tidying, which removes those of the landing too. They and the
    # versions of a return are found in the same partitions.
    tidied = add_kpis(tidy_returns(raw)).select(*STAGED_COLUMNS)
    return restated_figures(dealt_by(tidied, RETURN_KEY, raw.count()), snapshots)
