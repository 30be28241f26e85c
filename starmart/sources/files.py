"""Readers and writers for files and databases outside the warehouse.

``read_returns_csv`` reads headed CSV files of school returns from any folder the
cluster can reach. Each file is read as text lines numbered within the file, then
parsed by the same rules as uploaded files (``sources.uploads``), so a CSV dropped
in a folder and the same file uploaded line by line land identical rows.

``write_jdbc`` and ``read_jdbc`` copy a table to and from a relational database over
JDBC; the read is split into parallel ranges of an integer column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.uploads import landed_rows, parse_lines, quarantined_lines


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as (file_name, line_no, line).

    Each file is read whole by one task, which gives exact line numbers; returns are
    uploaded as one small file per LGA and year, so many files spread the work.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.split("value", "\n").alias("_lines"))
    lines = files.select("file_name", F.size("_lines").alias("_n"),
                         F.posexplode("_lines").alias("_i", "line"))
    final_newline = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~final_newline).select(
        "file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def read_returns_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed school returns and quarantined lines from headed CSV files under ``path``."""
    parsed = parse_lines(csv_lines(spark, path))
    return landed_rows(parsed), quarantined_lines(parsed)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Write ``df`` to a database table over JDBC, one connection per partition."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC in ``partitions`` parallel ranges of ``column``.

    Rows whose column is NULL are read by the first range, as JDBC range reads do.
    """
    return spark.read.jdbc(url=url, table=table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
