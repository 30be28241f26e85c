"""Schools that share a name multiply the education fact, but not what is stored or shuffled for it."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from starmart.plans import education
from starmart.sources.landing import EDUCATION_SCHEMA


def _returns(spark):
    """Made-up returns: 40 schools of one name, 5 without a name and one with a name of its own."""
    names = ["Central School"] * 40 + [None] * 5 + ["Hill School"]
    rows = [(f"Lga {i}", name, "Primary", "Public" if i % 2 else "Private", 100 + i, 50, 50 + i, 5, 2, 3, 4, 2024, "f", None)
            for i, name in enumerate(names)]
    return spark.createDataFrame(rows, EDUCATION_SCHEMA)


def test_the_fact_pairs_rows_with_every_school_of_their_name(spark, monkeypatch):
    monkeypatch.setattr(education, "KEYS_IN_LIST", 7)
    mart = education.EducationMart(_returns(spark))
    schools = mart.dim_school.select("school_key", F.col("school_name").alias("name"))
    expected = (mart.staged.join(schools, F.col("school_name").eqNullSafe(F.col("name")))
                .join(mart.dim_lga, F.col("lga") == F.col("lga_name")).withColumn("date_key", F.lit(1).cast("long")))
    assert mart.fact.count() == 40 * 40 + 5 * 5 + 1
    assert_same_rows(mart.fact, expected.select(*education.FACT_COLUMNS).toPandas())
