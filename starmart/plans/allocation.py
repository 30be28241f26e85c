"""New teaching posts shared out among schools, always to the school with most pupils per teacher.

Giving one post at a time would be a loop over all posts. Instead, a school's posts are seen as
a falling row of ratios, pupils / teachers, pupils / (teachers + 1) and so on, and the posts
go to the highest ratios of all schools. A few passes find a narrow range in which the posts
run out: above it every school gets its posts at once, and only the ratios inside it are put
in order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import safe_ratio
from starmart.operators.keys import number_rows
from starmart.plans.returns import SCHOOL, current_from_landing
from starmart.session import checkpoint_root
from starmart.sources.landing import education_raw

# Each pass cuts the range of ratios into so many parts.
_PARTS, _PASSES = 64, 5


def school_staffing(current: DataFrame, year: int) -> DataFrame:
    """Pupils and teachers per school in a year, for schools with at least one pupil and a known number of teachers."""
    return current.where(F.col("year") == year).groupBy(*SCHOOL).agg(
        F.sum("enrollment_total").alias("pupils"), F.sum("teachers_total").alias("teachers")).where("pupils >= 1 and teachers >= 0")


def _posts_above(ratio: float) -> Column:
    """Posts that a school takes before its pupils per teacher are down to ``ratio``.

    The division gives the number of teachers to within one; comparing ratios settles it.
    """
    near = F.greatest(F.col("_staff"), F.floor(F.col("pupils") / F.lit(ratio)) - 1)
    enough = F.coalesce(*[F.when(F.col("pupils") / (near + k) <= ratio, near + k) for k in range(3)], near + 3)
    return (enough - F.col("_staff")).cast("long")


def _first(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows by ``order``, then by the school's names."""
    return number_rows(rows, [*order, *[F.asc_nulls_last(c) for c in SCHOOL]], "_place").where(F.col("_place") <= n).drop("_place")


def _given(schools: DataFrame, posts: int) -> DataFrame:
    """Rows of schools with ``_posts`` for them; a school can have several rows."""
    without = schools.where("teachers = 0")
    n_without = without.count()
    if posts <= n_without:
        return _first(without, posts, F.desc("pupils")).withColumn("_posts", F.lit(1).cast("long"))
    posts -= n_without
    staffed = schools.withColumn("_staff", F.greatest("teachers", F.lit(1)))
    pupils, staff, high = staffed.agg(F.sum("pupils"), F.sum("_staff"), F.max(F.col("pupils") / F.col("_staff"))).first()
    # With all posts given, the mean ratio is pupils / (staff + posts), so they cannot run out below it.
    low = pupils / (staff + posts) * (1 - 1e-9)
    above_high = 0
    for _ in range(_PASSES):
        marks = [low + (high - low) * k / _PARTS for k in range(1, _PARTS)]
        counts = staffed.agg(*[F.sum(_posts_above(mark)) for mark in marks]).first()
        fitting = [(mark, n) for mark, n in zip(marks, counts, strict=True) if n <= posts]
        low = max([low, *[mark for mark, n in zip(marks, counts, strict=True) if n > posts]])
        if fitting:
            high, above_high = fitting[0]
    ranged = staffed.withColumns({"_above": _posts_above(high), "_until": _posts_above(low)})
    sure = ranged.select(*SCHOOL, "pupils", "teachers", (F.col("_above") + F.col("_staff") - F.col("teachers")).alias("_posts"))
    bids = ranged.where("_until > _above").withColumn("_taken", F.explode(F.sequence("_above", F.col("_until") - 1)))
    last = _first(bids.select(*SCHOOL, "pupils", "teachers", (F.col("pupils") / (F.col("_staff") + F.col("_taken"))).alias("_ratio")),
                  posts - above_high, F.desc("_ratio"))
    return sure.where("_posts > 0").unionByName(last.drop("_ratio").withColumn("_posts", F.lit(1).cast("long")))


def share_out(schools: DataFrame, percent: float) -> DataFrame:
    """Schools given new posts, when ``percent`` of all their teachers are to be added, rounded down.

    Schools without any teacher come first, those with most pupils before others. Ties go by
    the school's names, nulls last.
    """
    checkpoint_root(schools.sparkSession)
    schools = schools.select(*SCHOOL, "pupils", "teachers").checkpoint()
    teachers = schools.agg(F.sum("teachers")).first()[0] or 0
    posts = int(teachers * Fraction(str(percent)) // 100)
    given = _given(schools, posts) if posts else schools.limit(0).withColumn("_posts", F.lit(0).cast("long"))
    total = given.groupBy(*SCHOOL, "pupils", "teachers").agg(F.sum("_posts").alias("new_posts"))
    return total.select(*SCHOOL, "pupils", "teachers", "new_posts",
                        safe_ratio(F.col("pupils"), F.col("teachers")).alias("ratio_before"),
                        safe_ratio(F.col("pupils"), F.col("teachers") + F.col("new_posts")).alias("ratio_after"))


def teacher_allocation(spark: SparkSession, source_dir: str, year: int = 2024, percent: float = 5) -> DataFrame:
    """New teaching posts per school, given to the most strained schools of a year."""
    return share_out(school_staffing(current_from_landing(education_raw(spark, source_dir)), year), percent)
