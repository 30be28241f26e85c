"""Return histories: current versions, conflicts, quarantine, lateness, gaps and history.

``current_returns`` keeps, per (lga, school_name, year), the distinct staged rows of
the latest load. Merging loads is associative, commutative and idempotent, so it is
the same whether applied to the whole landing table at once, load by load, or batch
by batch in a stream (see ``merge_current``).

Scale notes. Every grouping here is by a school-year or a file. Those groups are
small by nature and, where a count of distinct values is needed, the values are
first reduced by a partial aggregate, so a hot LGA never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.education import STAGED_COLUMNS, add_kpis, stage_returns, tidy_returns
from starmart.sources.landing import EDUCATION_COLUMNS, education_raw, spread

RETURN_KEY = ["lga", "school_name", "year"]
SCHOOL = ["lga", "school_name", "school_type", "ownership"]
MEASURES = ["enrollment_total", "enrollment_male", "enrollment_female",
            "teachers_total", "teachers_male", "teachers_female", "classrooms"]


def _keyed(df: DataFrame, key: list[str]) -> DataFrame:
    cond = None
    for c in key:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def keyed_returns(staged: DataFrame) -> DataFrame:
    """Staged returns whose LGA, school and year are all known."""
    return _keyed(staged, RETURN_KEY)


def current_returns(staged: DataFrame) -> DataFrame:
    """Per school-year key, the distinct rows of its latest load."""
    keyed = _keyed(staged, RETURN_KEY)
    latest = F.max("loaded_at").over(Window.partitionBy(*RETURN_KEY))
    return (keyed.withColumn("_latest", latest).where(F.col("loaded_at") == F.col("_latest"))
            .drop("_latest").dropDuplicates().select(*STAGED_COLUMNS))


def current_from_landing(raw: DataFrame) -> DataFrame:
    """``current_returns(stage_returns(raw))`` without staging's own deduplication.

    Current returns keep distinct rows after tidying, which already removes the exact
    landing repeats staging drops, so one shuffle is saved with the same result.
    """
    return current_returns(add_kpis(tidy_returns(spread(raw.select(*EDUCATION_COLUMNS)))).select(*STAGED_COLUMNS))


def merge_current(current: DataFrame, load: DataFrame) -> DataFrame:
    """Merge staged rows of a new load into a current table; merging twice changes nothing."""
    return current_returns(current.select(*STAGED_COLUMNS).unionByName(load.select(*STAGED_COLUMNS)))


def conflicting_returns(staged: DataFrame) -> DataFrame:
    """School-years whose staged rows hold more than one distinct set of figures."""
    keyed = _keyed(staged, RETURN_KEY)
    versions = (keyed.groupBy(*RETURN_KEY, *MEASURES).agg(F.count(F.lit(1)).alias("_rows"))
                .groupBy(*RETURN_KEY).agg(F.count(F.lit(1)).alias("versions"),
                                           F.sum("_rows").alias("rows"))
                .where(F.col("versions") > 1))
    files = (keyed.groupBy(*RETURN_KEY, "source_file").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
        .groupBy(*RETURN_KEY).agg(F.count(F.lit(1)).alias("files"),
                                   F.min("_first").alias("first_loaded_at"),
                                   F.max("_last").alias("last_loaded_at")))
    return versions.join(files, RETURN_KEY).select(
        *RETURN_KEY, "versions", F.col("rows").cast("long"), "files", "first_loaded_at", "last_loaded_at")


def _any_negative(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def return_rules() -> list[tuple[str, Column]]:
    """Consistency rules of a staged return, in reporting order."""
    return [
        ("null_key", F.col("lga").isNull() | F.col("school_name").isNull() | F.col("year").isNull()),
        ("pupils_mismatch", F.coalesce(
            F.col("enrollment_male") + F.col("enrollment_female") != F.col("enrollment_total"), F.lit(False))),
        ("teachers_mismatch", F.coalesce(
            F.col("teachers_male") + F.col("teachers_female") != F.col("teachers_total"), F.lit(False))),
        ("no_teachers", F.coalesce((F.col("teachers_total") == 0) | F.col("teachers_total").isNull(), F.lit(False))
         & F.coalesce(F.col("enrollment_total") > 0, F.lit(False))),
        ("negative", _any_negative(MEASURES)),
    ]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row breaks, in rule order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def invalid_returns(staged: DataFrame) -> DataFrame:
    """Staged rows breaking a consistency rule, with the rules they break."""
    flagged = staged.withColumn("rules", broken_rules(return_rules()))
    return flagged.where(F.size("rules") > 0).select(
        "lga", "school_name", "year", "source_file", "loaded_at", "rules")


def late_files(raw: DataFrame, deadline: str = "04-01") -> DataFrame:
    """Files landed on or after the deadline following their school year."""
    month, day = (int(x) for x in deadline.split("-"))
    files = raw.groupBy("source_file").agg(
        F.max("year").alias("year"), F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"))
    due = F.make_timestamp(F.col("year") + 1, F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    with_due = files.where(F.col("year").isNotNull()).withColumn("_due", due)
    late = with_due.where(F.col("loaded_at") >= F.col("_due"))
    days = F.floor((F.unix_micros("loaded_at") - F.unix_micros("_due")) / F.lit(86_400_000_000)).cast("long")
    return late.select("source_file", "year", "loaded_at", days.alias("days_late"), F.col("rows").cast("long"))


def landing_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: arrival, rows, exact repeats and school years covered."""
    rows = raw.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("row_count"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    distinct = (raw.select(*EDUCATION_COLUMNS).distinct().groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("distinct_rows")))
    return rows.join(distinct, "source_file").select(
        "source_file", "loaded_at", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        "min_year", "max_year", F.col("source_file").contains("/correction_").alias("is_correction"))


def year_gaps(staged: DataFrame) -> DataFrame:
    """Schools with years missing between their first and last return."""
    keyed = _keyed(staged, RETURN_KEY)
    years = keyed.select(*SCHOOL, "year").distinct()
    per_school = years.groupBy(*SCHOOL).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_reported"), F.collect_list("year").alias("_years"))
    gaps = per_school.where(F.col("last_year") - F.col("first_year") + 1 > F.col("years_reported"))
    return gaps.select(
        *SCHOOL, "first_year", "last_year", "years_reported",
        F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))).alias("missing_years"))


def attribute_history(current: DataFrame) -> DataFrame:
    """Versions of each school's (type, ownership), split where the pair changes."""
    school = ["lga", "school_name"]
    keyed = _keyed(current, ["lga", "school_name"]).where(F.col("year").isNotNull())
    per_year = keyed.groupBy(*school, "year").agg(
        F.min_by(F.struct("school_type", "ownership"),
                 F.struct(F.coalesce(F.col("school_type").isNull(), F.lit(False)), "school_type",
                          F.coalesce(F.col("ownership").isNull(), F.lit(False)), "ownership")).alias("_pair"))
    w = Window.partitionBy(*school).orderBy("year")
    changed = F.when(F.lag("_pair").over(w).isNull(), F.lit(1)).when(
        ~F.lag("_pair").over(w).eqNullSafe(F.col("_pair")), F.lit(1)).otherwise(F.lit(0))
    versions = per_year.withColumn("_new", changed).withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max("year").over(Window.partitionBy(*school))
    grouped = (versions.withColumn("_last_year", last)
               .groupBy(*school, "_version").agg(
                   F.min("year").alias("valid_from_year"), F.max("year").alias("valid_to_year"),
                   F.first("_pair").alias("_pair"), F.max("_last_year").alias("_last_year")))
    return grouped.select(
        *school, "valid_from_year", F.col("_pair.school_type").alias("school_type"),
        F.col("_pair.ownership").alias("ownership"), "valid_to_year",
        (F.col("valid_to_year") == F.col("_last_year")).alias("is_current"))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_returns(education_raw(spark, source_dir))


def current_school_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current return of each school and year after merging all loads."""
    return current_from_landing(education_raw(spark, source_dir))


def conflicting_school_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """School-years whose landed returns disagree."""
    return conflicting_returns(_staged(spark, source_dir))


def invalid_school_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged school returns breaking basic consistency rules."""
    return invalid_returns(_staged(spark, source_dir))


def late_return_files(spark: SparkSession, source_dir: str, deadline: str = "04-01") -> DataFrame:
    """Landed files that arrived after their school year's deadline."""
    return late_files(education_raw(spark, source_dir), deadline)


def landing_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: arrival, rows, repeats and years covered."""
    return landing_audit(education_raw(spark, source_dir))


def school_year_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools with missing years between their first and last return."""
    return year_gaps(_staged(spark, source_dir))


def school_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned history of each school's type and ownership."""
    return attribute_history(current_from_landing(education_raw(spark, source_dir)))
