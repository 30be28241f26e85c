"""Harmonic packing of documents into token sequences of one capacity.

Pieces are sorted into reciprocal classes: class k holds lengths over capacity / (k + 1)
and up to capacity / k, and every bin of the class takes exactly k pieces. A bin needs
nothing from other classes or workers, so each input partition is packed on its own and
nothing is shuffled. Documents are cut at the capacity, then at its halves down to
``smallest_cut``; those pieces fill their bins exactly, and only tails shorter than that
leave padding. Bins still open at the end of a partition share their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.encoding import encoder
from starmart.llm.tables import texts

CAPACITY = 1024
# Shortest length that documents are cut at on purpose.
SMALLEST_CUT = 128
# Id that ends every document.
END_ID = 0

_SEQUENCE_BITS = 36
_SCHEMA = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
_BATCH_IDS = 1 << 19


class _Bins:
    """Sequences of one partition; ``closed`` holds the pieces of those that are complete."""

    def __init__(self, capacity: int, partition: int):
        self._capacity = capacity
        self._open: dict[int, list[tuple]] = {}
        self._next = partition << _SEQUENCE_BITS
        self.closed: list[tuple] = []
        self.ids = 0

    def add(self, piece: tuple) -> None:
        per_bin = self._capacity // len(piece[2])
        pieces = self._open.setdefault(per_bin, [])
        pieces.append(piece)
        if len(pieces) == per_bin:
            self._close(self._open.pop(per_bin))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.closed.append((*piece, self._next, offset))
            offset += len(piece[2])
        self.ids += offset
        self._next += 1

    def finish(self) -> None:
        """Put the pieces of open bins together, longest first, each into the first bin with room."""
        rest = sorted((p for pieces in self._open.values() for p in pieces), key=lambda p: -len(p[2]))
        self._open.clear()
        bins: list[list[tuple]] = []
        room: list[int] = []
        for piece in rest:
            k = next((k for k, free in enumerate(room) if free >= len(piece[2])), len(bins))
            if k == len(bins):
                bins.append([])
                room.append(self._capacity)
            bins[k].append(piece)
            room[k] -= len(piece[2])
        for pieces in bins:
            self._close(pieces)

    def take(self) -> pa.RecordBatch:
        doc_id, start, ids, tokens, sequence, offset = zip(*self.closed, strict=True)
        bounds = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=bounds[1:])
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)))
        self.closed, self.ids = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), lists, pa.array(tokens, pa.int64()),
             pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def cut_lengths(length: int, capacity: int, smallest: int) -> Iterator[int]:
    """Lengths to cut a document into: whole sequences, then halves, quarters and so on, then the tail."""
    size = capacity
    while length >= size >= smallest or length > capacity:
        yield size
        length -= size
    while length:
        size //= 2
        if size < smallest:
            yield length
            return
        if length >= size:
            yield size
            length -= size


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, smallest_cut: int = SMALLEST_CUT,
         end_id: int = END_ID) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the piece's first token within it, its ids,
    the document's token count, the sequence and the piece's offset there. A null or
    empty text is one end id. Repeated rows and rows without a doc_id are packed like
    any other. No documents give no rows.
    """
    smallest_cut = max(1, min(smallest_cut, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_all
        bins = _Bins(capacity, TaskContext.get().partitionId())
        for batch in batches:
            encoded = encode(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.int32(end_id))
                start = 0
                for length in cut_lengths(len(ids), capacity, smallest_cut):
                    bins.add((doc_id, start, ids[start:start + length], len(ids)))
                    start += length
                if bins.ids >= _BATCH_IDS:
                    yield bins.take()
        bins.finish()
        if bins.closed:
            yield bins.take()

    return texts(docs, docs["doc_id"].cast("long").alias("doc_id")).mapInArrow(run, _SCHEMA)
