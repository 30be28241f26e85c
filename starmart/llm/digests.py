"""Checksums of token id lists, to compare stored ids without moving them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def with_ids_crc32(df: DataFrame, ids: str) -> DataFrame:
    """Replace the list column ``ids`` by its length and its CRC-32.

    The checksum, in ``ids_crc32``, is unsigned and covers the ids as little-endian
    unsigned 32-bit integers. The length goes to ``length``.
    """
    others = [c for c in df.columns if c != ids]
    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "length long", "ids_crc32 long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                names=[*others, "length", "ids_crc32"])

    return df.select(*others, ids).mapInArrow(run, schema)
