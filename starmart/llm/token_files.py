"""Token ids of a corpus as Parquet files: one list of ids per document, in document order.

Ids are dictionary-encoded (a vocabulary fits one dictionary page), row groups and pages
have set sizes, and page indexes are written, so a reader that wants some documents or
only their lengths skips the rest. Files, and rows within them, ascend by doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder
from starmart.llm.tables import texts

END_ID = 2
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10

_SCHEMA = "doc_id long, tokens array<int>, n_tokens long, part int, before long"
_BATCH_IDS = 1 << 19


def _batch(rows: list[tuple], part: int) -> pa.RecordBatch:
    bounds = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(ids) for _, ids, _ in rows], out=bounds[1:])
    ids = np.concatenate([ids for _, ids, _ in rows]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
         pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.full(len(rows), part, np.int32)),
         pa.array([r[2] for r in rows], pa.int64())],
        names=["doc_id", "tokens", "n_tokens", "part", "before"])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids under ``path``.

    A null or empty text is one end id. Rows without a doc_id come first; rows with the
    same doc_id follow each other. No documents give files without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode_all, TaskContext.get().partitionId()
        rows, held, before = [], 0, 0
        for batch in batches:
            encoded = encode(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.int32(end_id))
                rows.append((doc_id, ids, before))
                before += len(ids)
                held += len(ids)
                if held >= _BATCH_IDS:
                    yield _batch(rows, part)
                    rows, held = [], 0
        if rows:
            yield _batch(rows, part)

    # The hash orders rows that share a doc_id and lets a range of them be split.
    order = ["doc_id", "tie"]
    ordered = (texts(docs, docs["doc_id"].cast("long").alias("doc_id"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    (ordered.mapInArrow(run, _SCHEMA).write
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "true")
     .option("compression", "zstd")
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, tokens.

    Only the columns that are used are read. ``start`` comes from the files' own running
    counts and one total per file part.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens")
