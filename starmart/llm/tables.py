"""Stored intermediate tables and size-checked broadcasts shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path

# Largest table, in bytes of its fixed-width rows, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage: whatever is derived from the result, lost executors included,
    reads the files instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows, of at most ``row_bytes`` each, fit ``limit``.

    ``df`` should be a stored table of fixed-width columns, whose row count comes from
    the file footers. A larger table stays unmarked and is joined by shuffling.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def texts(df: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """Only ``columns`` and the text, null texts as empty ones; other columns are left behind."""
    return df.select(*columns, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def filter_rows(df: DataFrame, keeps: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``df`` for whose texts ``keeps`` is true; it gets a string column, nulls included."""
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(keeps(batch.column(place))))

    return df.mapInArrow(run, df.schema)
