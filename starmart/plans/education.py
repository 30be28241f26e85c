"""The education mart: landing -> staging -> LGA, school and year dimensions -> fact.

Each step is a pure DataFrame -> DataFrame function; the functions taking
``(spark, source_dir)`` run a step over the landing tables stored in ``source_dir``.

Scale notes. Staging deduplicates on all 14 landing columns (one shuffle, hashed on
every column, so a hot LGA does not skew it). The dimensions need no staging: they start from
the distinct landed values of their own columns, and the fact stages only the years it
holds, so both the columns and the years are pruned at the scan. Dimension keys come from
``operators.keys.number_rows``, which never funnels rows into one task. The fact
joins staged rows to the school dimension on the name alone, a fan-out kept on
purpose: a name shared by k dimension rows yields k fact rows. It is the last step of
the fact and of the view, so its rows are never shuffled or stored on the way. The year dimension is
built from the ``years`` parameter, so broadcasting it is bounded by that list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import staged_percent, staged_ratio
from starmart.functions.text import strip, title_case
from starmart.operators.keys import dealt_by, number_rows, output_partitions
from starmart.sources.landing import EDUCATION_COLUMNS, education_raw

KPI_COLUMNS = ["student_teacher_ratio", "female_enrollment_pct", "female_teacher_pct"]
STAGED_COLUMNS = EDUCATION_COLUMNS + KPI_COLUMNS
FACT_COLUMNS = [
    "school_key", "lga_key", "date_key",
    "enrollment_total", "enrollment_male", "enrollment_female", "female_enrollment_pct",
    "teachers_total", "teachers_male", "teachers_female", "female_teacher_pct",
    "classrooms", "student_teacher_ratio",
]
DEFAULT_YEARS = (2024,)
# Keys of schools with one name that are expanded together.
KEYS_IN_LIST = 1000


def tidy_returns(df: DataFrame) -> DataFrame:
    """Strip the text columns that ``df`` has and title-case the LGA name."""
    tidy = {"lga": title_case(strip("lga")), **{c: strip(c) for c in ("school_name", "school_type", "ownership")}}
    return df.withColumns({c: value for c, value in tidy.items() if c in df.columns})


def add_kpis(df: DataFrame) -> DataFrame:
    """Pupil-teacher ratio and female shares, rounded to 2 places."""
    return df.withColumns({
        "student_teacher_ratio": staged_ratio(F.col("enrollment_total"), F.col("teachers_total")),
        "female_enrollment_pct": staged_percent(F.col("enrollment_female"), F.col("enrollment_total")),
        "female_teacher_pct": staged_percent(F.col("teachers_female"), F.col("teachers_total")),
    })


def stage_returns(raw: DataFrame, landed: Observation | None = None) -> DataFrame:
    """Staging rows: exact landing repeats removed first, then text tidied and KPIs added.

    Deduplication runs before tidying, so rows that only become equal after tidying
    (padding, LGA case) are all kept. ``landed`` observes the rows before deduplication.
    """
    rows = raw.select(*EDUCATION_COLUMNS)
    if landed is not None:
        rows = rows.observe(landed, F.count(F.lit(1)).alias("rows"))
    rows = dealt_by(rows, EDUCATION_COLUMNS, raw.count())
    return add_kpis(tidy_returns(rows.dropDuplicates())).select(*STAGED_COLUMNS)


def lga_dimension(staged: DataFrame) -> DataFrame:
    """One row per distinct tidied LGA (NULL included), keyed 1..n by code point, NULL last."""
    names = staged.select(F.col("lga").alias("lga_name")).distinct()
    keyed = number_rows(names, [F.col("lga_name").asc_nulls_last()], "lga_key")
    return keyed.select("lga_key", "lga_name")


SCHOOL_ORDER = ["lga_name", "school_name", "school_type", "ownership"]


def school_dimension(staged: DataFrame) -> DataFrame:
    """One row per distinct (school_name, school_type, ownership, lga), keyed densely."""
    schools = staged.select(
        "school_name", "school_type", "ownership", F.col("lga").alias("lga_name")).distinct()
    keyed = number_rows(schools, [F.col(c).asc_nulls_last() for c in SCHOOL_ORDER], "school_key")
    return keyed.select("school_key", "school_name", "school_type", "ownership", "lga_name")


def year_dimension(spark: SparkSession, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per chosen year, date_key 1..n in year order."""
    rows = [(i + 1, int(y)) for i, y in enumerate(sorted(set(int(y) for y in years)))]
    return spark.createDataFrame(rows, "date_key BIGINT, year INT")


def _of_years(staged: DataFrame, dim_lga: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged rows of the chosen years with the key of their year, and the key and name of their LGA."""
    s = staged.alias("s")
    return (s.join(F.broadcast(dim_date.alias("d")), F.col("s.year") == F.col("d.year"))
            .join(dim_lga.select("lga_key", "lga_name"), F.col("s.lga").eqNullSafe(F.col("lga_name")))
            .select("s.*", "date_key", "lga_key", "lga_name"))


def build_fact(staged: DataFrame, dim_school: DataFrame, dim_lga: DataFrame,
               dim_date: DataFrame) -> DataFrame:
    """Staged rows of the chosen years with surrogate keys in place of names.

    Names match null-safely; each staged row pairs with every school row of the same
    name. These pairs can be many times the rows of both sides, so they are made last, from
    lists of keys, and never shuffled. A name with many schools has several lists, which
    different tasks expand.
    """
    partitions = output_partitions(staged)
    lists = dim_school.groupBy("school_name").agg(F.expr(f"(count(*) - 1) div {KEYS_IN_LIST} + 1").alias("_lists"))
    named = lists.withColumnRenamed("school_name", "_name")
    keys = (dim_school.join(named, F.col("school_name").eqNullSafe(F.col("_name")))
            .groupBy("_name", F.pmod("school_key", "_lists").alias("_list"))
            .agg(F.sort_array(F.collect_list("school_key")).alias("_keys"))
            .repartition(partitions, F.coalesce("_name", F.lit("")), F.isnull("_name"), "_list"))
    rows = (_of_years(staged, dim_lga, dim_date).join(named, F.col("school_name").eqNullSafe(F.col("_name"))).drop("_name")
            .withColumn("_of", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_lists") - 1)))
            .repartition(partitions, F.coalesce("school_name", F.lit("")), F.isnull("school_name"), "_of"))
    pairs = rows.join(keys, F.col("school_name").eqNullSafe(F.col("_name")) & (F.col("_of") == F.col("_list")))
    return pairs.select(F.explode("_keys").alias("school_key"), *FACT_COLUMNS[1:])


VIEW_COLUMNS = [
    "lga_name", "school_name", "school_type", "ownership",
    "enrollment_total", "enrollment_male", "enrollment_female", "female_enrollment_pct",
    "teachers_total", "student_teacher_ratio", "classrooms",
]


def flatten_star(staged: DataFrame, dim_school: DataFrame, dim_lga: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The fact's rows with LGA and school attributes by key, rows that are alike counted in ``copies``.

    Schools that share name, type and ownership look the same beside a staged row, so they
    give one row here. ``each_copy`` turns the result into one row per fact row.
    """
    schools = dim_school.groupBy(F.col("school_name").alias("_name"), "school_type", "ownership").agg(
        F.count(F.lit(1)).alias("copies"))
    rows = _of_years(staged, dim_lga, dim_date).drop("school_type", "ownership")
    return rows.join(schools, F.col("school_name").eqNullSafe(F.col("_name"))).select(*VIEW_COLUMNS, "copies")


def each_copy(counted: DataFrame) -> DataFrame:
    """One row per fact row, from rows with their number of ``copies``."""
    return counted.select(*VIEW_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy")).drop("_copy")


class EducationMart:
    """The education star built lazily from one landing table, each part built once.

    Where staging is stored already, pass it as ``staged`` to build on it.
    """

    def __init__(self, raw: DataFrame, years: Iterable[int] = DEFAULT_YEARS, staged: DataFrame | None = None):
        self.raw = raw
        self.years = tuple(years)
        self._stored = staged
        self._parts: dict[str, DataFrame] = {}

    def _get(self, name: str, make) -> DataFrame:
        if name not in self._parts:
            self._parts[name] = make()
        return self._parts[name]

    @property
    def staged(self) -> DataFrame:
        return self._stored if self._stored is not None else stage_returns(self.raw)

    @property
    def staged_years(self) -> DataFrame:
        """Staging of the fact's years only."""
        chosen = F.col("year").isin([int(y) for y in self.years])
        return self._stored.where(chosen) if self._stored is not None else stage_returns(self.raw.where(chosen))

    def _values(self, *columns: str) -> DataFrame:
        """Distinct tidied values of some columns."""
        if self._stored is not None:
            return self._stored.select(*columns)
        return tidy_returns(self.raw.select(*columns).distinct())

    @property
    def dim_lga(self) -> DataFrame:
        return self._get("dim_lga", lambda: lga_dimension(self._values("lga")))

    @property
    def dim_school(self) -> DataFrame:
        return self._get("dim_school", lambda: school_dimension(self._values("school_name", "school_type", "ownership", "lga")))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: year_dimension(self.raw.sparkSession, self.years))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: build_fact(self.staged_years, self.dim_school, self.dim_lga, self.dim_date))

    @property
    def counted_view(self) -> DataFrame:
        """The view with rows that are alike counted, dealt out evenly."""
        return self._get("counted_view", lambda: flatten_star(
            self.staged_years, self.dim_school, self.dim_lga, self.dim_date).repartition(output_partitions(self.raw)))

    @property
    def view(self) -> DataFrame:
        return self._get("view", lambda: each_copy(self.counted_view))


def _mart(spark: SparkSession, source_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> EducationMart:
    return EducationMart(education_raw(spark, source_dir), years)


def education_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged school returns: deduplicated, tidied, with the three KPIs."""
    return _mart(spark, source_dir).staged


def education_lga_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The education mart's LGA dimension."""
    return _mart(spark, source_dir).dim_lga


def school_dimension_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The education mart's school dimension."""
    return _mart(spark, source_dir).dim_school


def education_fact(spark: SparkSession, source_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The education fact for the chosen years (default 2024)."""
    return _mart(spark, source_dir, years).fact


def school_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened education star behind the dashboard."""
    return _mart(spark, source_dir).view
