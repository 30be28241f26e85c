"""Returns tied to school versions, and files withdrawn from the landing table."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from starmart.plans import returns, returns_sql, versions, withdrawals
from starmart.plans.education import stage_returns
from starmart.session import scratch_name, scratch_path
from starmart.sources.landing import education_raw


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(versions.versioned_education_mart, returns_sql.VERSIONED_EDUCATION_MART_SQL),
                                     (withdrawals.withdraw_landed_files, returns_sql.WITHDRAW_LANDED_FILES_SQL)],
                         ids=["versioned_education_mart", "withdraw_landed_files"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    source = request.getfixturevalue(scale)
    assert_same_rows(job(spark, source), duckdb_result(source, sql))


def test_a_return_without_a_school_version_stops_the_load(spark, small_dir):
    current = returns.current_school_returns(spark, small_dir)
    wh = versions.VersionedWarehouse(spark, scratch_path(spark, "test-versions"), scratch_name("versions"))
    wh.build(current)
    rows = wh.facts().count()
    assert rows == current.count()
    with pytest.raises(PySparkException, match="no version of school"):
        wh.load_fact(current.withColumn("year", F.col("year") + 50))
