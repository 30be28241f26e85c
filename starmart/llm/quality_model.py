"""Document quality by logistic regression over hashed word n-grams.

Words and pairs of words are hashed to a fixed number of weights, and so are runs of three
written forms (capitals, digits, signs, a word repeating the last), which carry over to
words never seen in training. Weights follow the regularised leader: learning rates per
feature, and an absolute penalty that leaves most weights at zero. Scoring is a sparse
dot product of a text's n-grams with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import held_out, training_sample
from starmart.llm.tables import filter_rows, texts
from starmart.llm.words import _NGRAM, Words, mix, text_slices

WEIGHT_BITS = 20
# Labelled documents the weights are fitted on.
TRAINING_ROWS = 3000
THRESHOLD = 0.3

_EPOCHS = 4
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.1
# Written forms: bits for what a word holds.
_FORM = np.zeros(256, np.uint8)
_FORM[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 1
_FORM[128:] = 1
_FORM[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
_FORM[[ord(c) for c in "0123456789"]] = 4
_FORM[[ord(c) for c in ".,;:'\"()-?"]] = 8
_FORM[[ord(c) for c in "#*$%&<>@^~_=+/\\{}[]`"]] = 16
_FORM[ord("!")] = 32
_FORM[ord("|")] = 64
_REPEATS = 128


class NgramFeatures:
    """Weight indexes of the n-grams of a run of texts, in three groups with bounds per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, bits: int = WEIGHT_BITS):
        words = Words(data, offsets, fold_case=True)
        hashes = words.hashes()
        forms = np.zeros(len(hashes), np.uint8)
        if len(hashes):
            raw = np.bitwise_or.reduceat(_FORM[data], words.starts)
            forms[:] = raw
            same = hashes[1:] == hashes[:-1]
            forms[1:][same] |= _REPEATS
            heads = words.first[:-1][words.first[:-1] < len(hashes)]
            forms[heads] = raw[heads]
        coded = mix(forms.astype(np.uint64) + np.uint64(1))
        shift = np.uint64(64 - bits)
        self.first = words.first
        self.groups = []
        for values, n in ((hashes, 1), (hashes, 2), (coded, 3)):
            size = max(0, len(values) - n + 1)
            keys = np.full(size, n, np.uint64)
            for k in range(n):
                keys = keys + values[k:size + k] * _NGRAM[k + n - 1]
            # An n-gram belongs to the text of its first word and must end there too.
            ends = np.maximum(words.first[1:] - n + 1, words.first[:-1])
            self.groups.append(((mix(keys) >> shift).astype(np.int64), np.minimum(words.first[:-1], size),
                                np.minimum(ends, size)))

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Log odds of every text: each group's sum of weights over the root of its size."""
        total = np.full(len(self.first) - 1, bias)
        for index, starts, ends in self.groups:
            sums = np.concatenate([[0.0], np.cumsum(weights[index], dtype=np.float64)])
            total += (sums[ends] - sums[starts]) / np.sqrt(np.maximum(ends - starts, 1))
        return total

    def sparse(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and values of one text as a sparse vector."""
        index = [i[s[text]:e[text]] for i, s, e in self.groups]
        value = [np.full(len(i), 1 / np.sqrt(max(len(i), 1))) for i in index]
        found, inverse = np.unique(np.concatenate(index), return_inverse=True)
        return found.astype(np.int32), np.bincount(inverse, np.concatenate(value), len(found)).astype(np.float32)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, l1: float = _L1,
                epochs: int = _EPOCHS) -> tuple[np.ndarray, float]:
    """Follow-the-regularised-leader weights and bias for sparse rows (indexes, values, label)."""
    z, n = np.zeros(size), np.zeros(size)
    share = np.clip(np.mean([y for *_, y in rows]) if rows else 0.5, 0.01, 0.99)
    bias, bias_n = float(np.log(share / (1 - share))), 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            index, value, label = rows[k]
            current = weights(z[index], n[index])
            error = 1 / (1 + np.exp(-np.clip(bias + current @ value, -35, 35))) - label
            gradient = error * value
            sigma = (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / _ALPHA
            z[index] += gradient - sigma * current
            n[index] += gradient ** 2
            bias_n += error ** 2
            bias -= _ALPHA / (_BETA + np.sqrt(bias_n)) * error
    return weights(z, n).astype(np.float32), float(bias)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit weights and bias on at most ``rows`` labelled documents outside the held-out fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            truth, ids = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(2)):
                features = NgramFeatures(data, offsets)
                found = [features.sparse(k) for k in range(len(offsets) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:first + len(found)], pa.int64()),
                     pa.array(truth[first:first + len(found)], pa.int32()),
                     pa.array([i.tobytes() for i, _ in found], pa.binary()),
                     pa.array([v.tobytes() for _, v in found], pa.binary())],
                    names=["doc_id", "label", "indexes", "values"])

    found = training_sample(docs, labels, label, rows).mapInArrow(
        run, "doc_id long, label int, indexes binary, values binary").toArrow().sort_by("doc_id")
    return fit_weights([
        (np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), y)
        for y, i, v in zip(*(found[c].to_pylist() for c in ("label", "indexes", "values")), strict=True)],
        1 << WEIGHT_BITS)


def _scores(column: pa.Array, model: tuple[np.ndarray, float]) -> np.ndarray:
    odds = [NgramFeatures(data, offsets).scores(*model) for _, data, offsets in text_slices(column)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(odds or [np.empty(0)]), -35, 35)))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    A null, empty or wordless text gets the score of the bias alone. Repeated rows are
    scored each; extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model))],
                                             names=["doc_id", "score"])

    scored = texts(docs, docs["doc_id"].cast("long").alias("doc_id")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_quality(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``threshold`` or more."""
    return filter_rows(docs, lambda column: _scores(column, model) >= threshold)
