"""Streaming jobs end where the batch jobs do, across restarts and late arrivals."""

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from starmart.plans import returns
from starmart.plans.education import stage_returns
from starmart.session import scratch_path
from starmart.sources.landing import EDUCATION_COLUMNS, EDUCATION_SCHEMA, education_raw, education_uploads
from starmart.streaming import jobs


def _drop_file(df, folder, name, scratch):
    """Write df as one Parquet file named ``name`` into ``folder``, as an arriving upload would."""
    tmp = os.path.join(scratch, f"tmp-{name}")
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(part, os.path.join(folder, name))


@pytest.fixture()
def arrivals(spark, small_dir, tmp_path):
    """Landing rows in four arrival files: rough load order, a late old-year file, repeats."""
    raw = education_raw(spark, small_dir)
    ordered = raw.withColumn("_b", F.ntile(3).over(Window.orderBy("loaded_at", "source_file")))
    chunks = [ordered.where(F.col("_b") == i).drop("_b") for i in (1, 2, 3)]
    late = chunks[0].where(F.col("year") == 2018)
    repeats = chunks[0].limit(25)
    files = [chunks[0], chunks[2], chunks[1].unionByName(repeats), late]
    return raw, files, str(tmp_path)


def _run_in_two_starts(spark, files, scratch, start):
    incoming = os.path.join(scratch, "incoming")
    for i, df in enumerate(files[:2]):
        _drop_file(df, incoming, f"load-{i}.parquet", scratch)
    start(jobs.read_stream(spark, incoming, EDUCATION_SCHEMA, "*.parquet", files_per_trigger=1)).awaitTermination()
    for i, df in enumerate(files[2:], start=2):
        _drop_file(df, incoming, f"load-{i}.parquet", scratch)
    start(jobs.read_stream(spark, incoming, EDUCATION_SCHEMA, "*.parquet", files_per_trigger=1)).awaitTermination()


def _union(files):
    out = files[0]
    for f in files[1:]:
        out = out.unionByName(f)
    return out.select(*EDUCATION_COLUMNS)


def test_stream_staging_equals_batch_staging(spark, arrivals):
    raw, files, scratch = arrivals
    root = scratch_path(spark, "test-stream-staging")
    _run_in_two_starts(spark, files, scratch,
                       lambda s: jobs.landing_to_staging(s, f"{root}/staging", f"{root}/ck"))
    got = spark.read.parquet(f"{root}/staging")
    assert_same_rows(got, stage_returns(_union(files)).toPandas())


def test_stream_current_returns_equal_batch(spark, arrivals):
    raw, files, scratch = arrivals
    root = scratch_path(spark, "test-stream-current")
    _run_in_two_starts(spark, files, scratch,
                       lambda s: jobs.current_returns(s, f"{root}/current", f"{root}/ck", compact_every=2))
    expected = returns.current_returns(stage_returns(_union(files))).toPandas()
    assert_same_rows(jobs.read_current(spark, f"{root}/current"), expected)
    # A merge that was stopped before it was recorded does not count.
    spark.createDataFrame([("half",)], "lga string").write.parquet(f"{root}/current/base-99")
    assert_same_rows(jobs.read_current(spark, f"{root}/current"), expected)


def test_stream_counts_per_lga_year_equal_batch(spark, arrivals):
    raw, files, scratch = arrivals
    root = scratch_path(spark, "test-stream-lga-year")
    _run_in_two_starts(spark, files, scratch,
                       lambda s: jobs.returns_per_lga_year(s, f"{root}/result", f"{root}/ck"))
    rows = _union(files).select(jobs.title_case(jobs.strip("lga")).alias("lga"), "year", "source_file", "loaded_at")
    expected = (rows.where("lga IS NOT NULL AND year IS NOT NULL").groupBy("lga", "year")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"),
                     F.max("loaded_at").alias("last_loaded_at")))
    assert_same_rows(spark.read.parquet(f"{root}/result"), expected.toPandas())


def test_stream_daily_volume_equal_batch(spark, arrivals):
    raw, files, scratch = arrivals
    root = scratch_path(spark, "test-stream-volume")
    _run_in_two_starts(spark, files, scratch,
                       lambda s: jobs.load_volume_by_day(s, f"{root}/result", f"{root}/ck"))
    all_rows = _union(files)
    expected = (all_rows.groupBy(F.date_trunc("day", "loaded_at").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"),
                     F.count(F.when(F.col("year") < F.year("loaded_at") - 1, 1)).alias("late_rows")))
    assert_same_rows(spark.read.parquet(f"{root}/result"), expected.toPandas())


def test_years_beyond_every_timestamp_are_counted(spark, small_dir, tmp_path):
    row = education_raw(spark, small_dir).limit(1).withColumn("loaded_at", F.lit("2024-03-01 12:00:00").cast("timestamp"))
    # Mistyped years made up for the test, next to the last late one, the first that is not, and none.
    years = spark.createDataFrame([(y,) for y in (3_000_000_000, 300_000, -300_000, 2022, 2023, None)], "year BIGINT")
    row.drop("year").crossJoin(years).select(*EDUCATION_COLUMNS).write.parquet(str(tmp_path / "education_raw.parquet"))
    assert [(r["rows"], r.late_rows) for r in jobs.windowed_load_volume(spark, str(tmp_path)).collect()] == [(6, 2)]


@pytest.mark.parametrize("job, table, ignored", [
    (jobs.stream_returns_per_lga_year, "education_raw", []),
    (jobs.windowed_load_volume, "education_raw", []),
    (jobs.stream_landing_to_staging, "education_raw", []),
    (jobs.stream_current_returns, "education_raw", []),
    (jobs.stream_upload_ingest, "education_uploads", ["loaded_at"]),
])
def test_a_table_stored_as_a_folder_streams_like_a_single_file(spark, small_dir, tmp_path, job, table, ignored):
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    expected = job(spark, small_dir).drop(*ignored).toPandas()
    assert len(expected)
    assert_same_rows(job(spark, str(tmp_path)).drop(*ignored), expected)
