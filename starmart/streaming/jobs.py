"""Structured Streaming versions of landing, staging and the running counts.

Every job reads Parquet files as they appear in a folder, keeps its progress in a
checkpoint folder, and writes to a sink that tolerates a replayed micro-batch:

* ``upload_ingest``: lines of uploaded files are parsed one by one (stateless), and
  each micro-batch's landed rows and quarantined lines are written to partitions
  named by the batch id, so a replay overwrites its own output.
* ``landing_to_staging``: exact repeats are dropped with streaming deduplication
  over all 14 landing columns. No watermark is set, because a repeat or a late file
  may arrive any time later; the state store keeps the seen rows.
* ``current_returns``: each micro-batch is reduced to its current returns and added as
  files of its own. From time to time all of them are merged into a new base, which
  counts once it is recorded; nothing that readers use is changed or removed.
* ``returns_per_lga_year`` and ``load_volume_by_day``: stateful aggregations in
  complete mode, their result replaced on every trigger. The state holds one row per
  group and file, from which files are counted.

Jobs run with ``availableNow`` triggers in the ``(spark, source_dir)`` entry points
(process what has arrived, then stop); a long-running deployment uses a processing
time trigger on the same builders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.text import strip, title_case
from starmart.plans.education import STAGED_COLUMNS, add_kpis, tidy_returns
from starmart.plans.returns import current_returns as reduce_current
from starmart.plans.returns import merge_current
from starmart.session import scratch_path
from starmart.sources.paths import is_folder, path_exists
from starmart.sources.landing import EDUCATION_COLUMNS, EDUCATION_SCHEMA, table_path
from starmart.sources.uploads import landed_rows, parse_lines, quarantined_lines

UPLOAD_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
STAGED_SCHEMA = f"{EDUCATION_SCHEMA}, student_teacher_ratio DOUBLE, female_enrollment_pct DOUBLE, female_teacher_pct DOUBLE"
# Micro-batches between two merges of the current returns.
COMPACT_EVERY = 20


def read_stream(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: str) -> DataFrame:
    """The landing table ``name`` as a stream, whether it is one Parquet file or a folder of them."""
    path = table_path(source_dir, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schema)
    return read_stream(spark, source_dir, schema, f"{name}.parquet")


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def upload_ingest(lines: DataFrame, landing_path: str, quarantine_path: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Land uploaded lines as they arrive; rows of a micro-batch share its time as loaded_at."""
    parsed = parse_lines(lines).withColumn("_arrived", F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        (landed_rows(batch, F.col("_arrived")).select("*", tag).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(landing_path))
        (quarantined_lines(batch).select("*", tag).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        batch.unpersist()

    return _trigger(parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()


def landing_to_staging(landed: DataFrame, staging_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append newly seen landing rows, tidied and with KPIs, to the staging table."""
    fresh = landed.select(*EDUCATION_COLUMNS).dropDuplicates(EDUCATION_COLUMNS)
    staged = add_kpis(tidy_returns(fresh)).select(*STAGED_COLUMNS)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("path", staging_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def _parts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The recorded base of a table of current returns and what was added since; either may be empty."""
    def read(folder: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)

    last = read(f"{path}/bases", "batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    added = read(f"{path}/added", f"{STAGED_SCHEMA}, batch_id BIGINT")
    if last is None:
        return spark.createDataFrame([], STAGED_SCHEMA), added.drop("batch_id")
    return read(f"{path}/base-{last}", STAGED_SCHEMA), added.where(F.col("batch_id") > last).drop("batch_id")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current returns that ``current_returns`` keeps under ``path``."""
    return merge_current(*_parts(spark, path))


def current_returns(landed: DataFrame, path: str, checkpoint: str, compact_every: int = COMPACT_EVERY,
                    once: bool = True) -> StreamingQuery:
    """Keep the current return per school and year as landed rows stream in; see ``read_current``.

    A micro-batch that is repeated after a stop replaces its own files, and merging it again
    changes nothing.
    """
    staged = add_kpis(tidy_returns(landed.select(*EDUCATION_COLUMNS))).select(*STAGED_COLUMNS)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reduce_current(batch).write.mode("overwrite").parquet(f"{path}/added/batch_id={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            read_current(spark, path).write.mode("overwrite").parquet(f"{path}/base-{batch_id}")
            spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("append").parquet(f"{path}/bases")

    writer = staged.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def _replace_with(result_path: str, summarise: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(result_path)
    return write


def returns_per_lga_year(landed: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running rows, files and latest load per tidied LGA and school year."""
    rows = (landed.select(title_case(strip("lga")).alias("lga"), "year", "source_file", "loaded_at")
            .where(F.col("lga").isNotNull() & F.col("year").isNotNull()))
    per_file = rows.groupBy("lga", "year", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))

    def summarise(files: DataFrame) -> DataFrame:
        return files.groupBy("lga", "year").agg(
            F.sum("rows").alias("rows"), F.count("source_file").alias("files"), F.max("last_loaded_at").alias("last_loaded_at"))

    writer = (per_file.writeStream.outputMode("complete").foreachBatch(_replace_with(result_path, summarise))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def load_volume_by_day(landed: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Rows, files and late rows per UTC day of loading, by event time."""
    # A row is late when its school year is below the UTC year of loading minus one. Years are
    # compared as numbers, since a mistyped one may lie beyond every timestamp.
    loaded_utc = F.to_utc_timestamp("loaded_at", F.current_timezone())
    late = F.col("year") < F.year(loaded_utc) - 1
    per_file = landed.groupBy(F.window("loaded_at", "1 day").alias("w"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.coalesce(late, F.lit(False)), F.lit(1))).alias("late_rows"))

    def summarise(files: DataFrame) -> DataFrame:
        return files.groupBy(F.col("w.start").alias("window_start")).agg(
            F.sum("rows").alias("rows"), F.count("source_file").alias("files"), F.sum("late_rows").alias("late_rows"))

    writer = (per_file.writeStream.outputMode("complete").foreachBatch(_replace_with(result_path, summarise))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def _education_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_stream(spark, source_dir, "education_raw", EDUCATION_SCHEMA)


def stream_upload_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows after streaming every uploaded file that has arrived."""
    root = scratch_path(spark, "stream-upload-ingest")
    lines = table_stream(spark, source_dir, "education_uploads", UPLOAD_SCHEMA)
    upload_ingest(lines, f"{root}/landing", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/landing").select(*EDUCATION_COLUMNS)


def stream_landing_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table after streaming every landed row that has arrived."""
    root = scratch_path(spark, "stream-staging")
    landing_to_staging(_education_stream(spark, source_dir), f"{root}/staging", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(STAGED_SCHEMA).parquet(f"{root}/staging")


def stream_current_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current returns after streaming every landed row that has arrived."""
    root = scratch_path(spark, "stream-current")
    current_returns(_education_stream(spark, source_dir), f"{root}/current", f"{root}/checkpoint").awaitTermination()
    return read_current(spark, f"{root}/current")


def stream_returns_per_lga_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts per LGA and school year after streaming every landed row."""
    root = scratch_path(spark, "stream-lga-year")
    returns_per_lga_year(_education_stream(spark, source_dir), f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/result")


def windowed_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and files per day of loading after streaming every landed row."""
    root = scratch_path(spark, "stream-load-volume")
    load_volume_by_day(_education_stream(spark, source_dir), f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/result")
