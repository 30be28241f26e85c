"""Toxicity of texts whose spelling may be disguised.

Digits and signs stand for letters, letters are repeated or set apart: a disguised word is
read as a noisy version of a plain one. Each of its characters has a few readings, which
form a lattice; Viterbi decoding under a character language model of the whole corpus
picks the likeliest plain text. Words and word beginnings of the restored text are then
weighed by a sparse logistic regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import held_out, training_sample
from starmart.llm.quality_model import fit_weights
from starmart.llm.tables import stored, texts
from starmart.llm.words import text_slices

# Labelled documents the weights are fitted on.
TRAINING_ROWS = 6000
THRESHOLD = 0.5
_EPOCHS = 30
# Least share of toxic documents among those that hold a telling word.
MIN_TOXIC_SHARE = 0.8
# Tokens remembered by one worker; when full, the memory starts over.
REMEMBERED = 1_000_000

# What a digit or sign may stand for in a disguised word.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "%": "o", "€": "e", "£": "l",
}
# Log probabilities of the channel: a sign read as a letter, a sign that means nothing, a
# letter repeated for effect, and a gap set between the letters of a word.
_AS_LETTER, _NOTHING, _REPEATED, _GAP = -1.0, -6.0, -0.5, -1.0

# Characters of the language model: 0 between words, a to z, 27 for any other letter.
_SYMBOLS = 28
_OTHER = 27
_symbol = np.zeros(256, np.int64)
_symbol[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = range(1, 27)
_symbol[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = range(1, 27)
_symbol[128:] = _OTHER

_EDGE = ".,;:!?\"'()[]{}<>-_*#%&$|~`/\\"
# Signs at the edge of a word that never stand for a letter.
_PUNCTUATION = "".join(c for c in _EDGE if c not in READINGS)
_LONG_RUN = re.compile(r"(.)\1\1", re.S)
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+*€£])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|+*€£])(?![^\s.\-_*])){3,}")
_RUNS = re.compile(r"(.)\1*", re.S)
_SHORTEST_BEGINNING, _LONGEST_BEGINNING = 4, 8


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow each other, over all whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                whole = (data & 0xC0) != 0x80
                ends = np.concatenate([[0], np.cumsum(whole)])[offsets]
                symbols = _symbol[data[whole]]
                # Two marks before and after every text keep texts apart.
                apart = np.zeros(len(symbols) + 2 * len(offsets), np.int64)
                apart[np.arange(len(symbols)) + 2 * np.repeat(np.arange(1, len(offsets)), np.diff(ends))] = symbols
                total += np.bincount((apart[:-2] * _SYMBOLS + apart[1:-1]) * _SYMBOLS + apart[2:],
                                     minlength=_SYMBOLS ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["triple", "n"])

    counts = np.zeros(_SYMBOLS ** 3, np.int64)
    for triple, n in texts(docs).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] = n
    return counts


class Channel:
    """Restores disguised words under a character model given by its triple counts."""

    def __init__(self, counts: np.ndarray):
        triples = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS) + 0.0
        triples[0, 0, 0] = 0
        pairs = triples.sum(0) + 0.5
        lower = pairs / pairs.sum(1, keepdims=True)
        self._log = np.log((triples + 5 * lower) / (triples.sum(2, keepdims=True) + 5)).tolist()

    def restore(self, disguised: str) -> str:
        """The likeliest plain text of a lower-case token or of spaced-out letters."""
        log = self._log
        # Per last two symbols: score and the text so far, as a chain of characters.
        states = {(0, 0): (0.0, None)}
        for run in _RUNS.finditer(disguised + " "):
            char, length = run[1], len(run[0])
            options = _options(char, length, run.end() > len(disguised))
            following: dict = {}
            for (one, two), (score, chain) in states.items():
                for text, cost in options:
                    a, b, total, longer = one, two, score + cost, chain
                    for c in text:
                        symbol = ord(c) - 96 if "a" <= c <= "z" else _OTHER if c.isalpha() else 0
                        if symbol or b:
                            total += log[a][b][symbol]
                            a, b = b, symbol
                            longer = (c if symbol else " ", longer)
                    if (a, b) not in following or total > following[a, b][0]:
                        following[a, b] = (total, longer)
            states = following
        chain = max(states.values(), key=lambda s: s[0])[1]
        letters = []
        while chain:
            letters.append(chain[0])
            chain = chain[1]
        return "".join(reversed(letters)).strip()


def _options(char: str, length: int, last: bool) -> list[tuple[str, float]]:
    """Readings of a run of one character, each with its log probability."""
    if last:
        return [(" ", 0.0)]
    if char.isalpha():
        if length < 3:
            return [(char * length, 0.0)]
        return [(char, _REPEATED), (char * 2, _REPEATED)]
    options = [(" ", 0.0 if char.isspace() else _NOTHING), ("", _GAP if char in " .-_*" else _NOTHING)]
    return options + [(letter * min(length, 2), _AS_LETTER) for letter in READINGS.get(char, "")]


def features(word: str) -> tuple[str, ...]:
    """A restored word and its beginnings."""
    return (word + " ", *(word[:k] for k in range(_SHORTEST_BEGINNING, min(len(word), _LONGEST_BEGINNING) + 1)))


class Restored(dict):
    """Maps a lower-case token to ``weigh`` of the plain words it stands for."""

    def __init__(self, channel: Channel, weigh, remembered: int = REMEMBERED):
        super().__init__()
        self._channel, self._weigh, self._remembered = channel, weigh, remembered

    def __missing__(self, token: str):
        plain = token.strip(_PUNCTUATION)
        if plain.isalpha() and not _LONG_RUN.search(plain):
            words = {plain}  # nothing in it has a second reading
        else:
            plain = plain.strip(_EDGE)
            words = {plain} if plain else set()
            if any(c.isalpha() for c in token):
                words.update(self._channel.restore(token).split())
        found = self._weigh(words)
        if len(self) >= self._remembered:
            self.clear()
        self[token] = found
        return found

    def of_text(self, text: str) -> set:
        """Everything found in the tokens and spaced-out words of a text."""
        text = text.lower()
        tokens = set(text.split())
        found = set().union(*map(self.__getitem__, tokens))
        for run in _SPACED.finditer(text):
            found.update(self._weigh(set(self._channel.restore(run[0]).split())))
        return found


def _all_features(words: set[str]) -> frozenset[str]:
    return frozenset(f for word in words for f in features(word))


def train_toxicity(docs: DataFrame, labels: DataFrame, channel: Channel, label: str = "toxic",
                   rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """Weights of words and beginnings, and the bias, from at most ``rows`` labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = Restored(channel, _all_features, REMEMBERED // 4)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = [sorted(restored.of_text(t.as_py())) for t in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.list_(pa.string()))],
                                                 names=["doc_id", "label", "features"])

    sample = stored(training_sample(docs, labels, label, rows).mapInArrow(
        run, "doc_id long, label int, features array<string>"), "toxicity-sample")
    # Only what leans to toxic documents is evidence, and two documents may share anything by chance.
    telling = (sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
               .where((F.col("n") > 2) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))).select("feature"))
    kept = (sample.select("doc_id", "label", F.explode("features").alias("feature")).join(telling, "feature")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("feature")).alias("features")))
    kept = sample.select("doc_id", "label").join(kept, "doc_id", "left")
    number: dict[str, int] = {}
    found = []
    for row in sorted(kept.toArrow().to_pylist(), key=lambda r: r["doc_id"]):
        index = np.array([number.setdefault(f, len(number)) for f in row["features"] or []], np.int64)
        found.append((index, np.ones(len(index)), row["label"]))
    weights, bias = fit_weights(found, len(number), l1=0.1, epochs=_EPOCHS)
    return {f: float(weights[k]) for f, k in number.items() if weights[k]}, bias


def score_toxicity(docs: DataFrame, channel: Channel, model: tuple[dict[str, float], float],
                   threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    A null, empty or wordless text gets the score of the bias alone. Repeated rows are
    scored each; extra columns are ignored.
    """
    weights, bias = model

    def weigh(words: set[str]) -> tuple[str, ...]:
        return tuple(f for word in words for f in features(word) if f in weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = Restored(channel, weigh)
        for batch in batches:
            odds = np.array([bias + sum(sorted(weights[f] for f in restored.of_text(t.as_py())))
                             for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -35, 35))))], names=["doc_id", "score"])

    scored = texts(docs, docs["doc_id"].cast("long").alias("doc_id")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
