"""Dense surrogate keys and running offsets without a single-partition window.

A global ``row_number()`` window pulls every row into one task. Instead the rows are
range-partitioned on the ordering, sorted within partitions and checkpointed to the
shared checkpoint folder, which pins partition contents even if executors are lost.
Each row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits), and each
partition's starting offset from a per-partition count. That count table has one row
per partition, so broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_ROW_BITS = 33


def _pinned_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, stored so partitions cannot change.

    No partition count is given, so adaptive execution may merge neighbouring ranges
    of a small table; merged ranges stay contiguous, so the order is kept.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.checkpoint(eager=True)


def number_rows(df: DataFrame, order: Sequence[Column], key: str, start: int | Column = 1) -> DataFrame:
    """Add ``key`` numbering rows start, start + 1, ... in ``order``, without gaps.

    ``order`` should be total (distinct rows); rows that tie get distinct numbers in
    an unspecified order. ``start`` may be a literal or a scalar column expression.
    """
    pinned = _pinned_order(df, order).withColumn("_mid", F.monotonically_increasing_id())
    with_pos = pinned.select(
        "*",
        F.shiftright("_mid", _ROW_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_pos"),
    ).drop("_mid")
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = with_pos.join(F.broadcast(offsets), "_pid").withColumn(
        key, (F.col("_before") + F.col("_pos") + start_col).cast("long"))
    return numbered.drop("_pid", "_pos", "_before")


def running_offsets(df: DataFrame, order: Sequence[Column], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    A distributed exclusive prefix sum: per-partition running sums plus the totals of
    the partitions before it.
    """
    pinned = _pinned_order(df, order).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = pinned.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = pinned.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_w").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    return (with_local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_before"))


# Most rows a table may have to be broadcast by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Otherwise it is returned unmarked and Spark's own size-checked join selection and
    adaptive skew handling apply.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def output_partitions(df: DataFrame) -> int:
    """Partitions for a step that expands few rows into many: at least one per core."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


# Rows that one task may have to hold when it removes repeats.
ROWS_IN_TASK = 250_000


def dealt_by(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """A large ``df`` of about ``rows`` rows dealt out by the values of ``columns``, few enough to a task.

    Grouping by these columns or more then needs no further shuffle, and the memory of its tasks
    does not grow with the table. A small ``df`` is returned as it is.
    """
    if rows <= ROWS_IN_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(output_partitions(df), -(-rows // ROWS_IN_TASK)), *columns)
