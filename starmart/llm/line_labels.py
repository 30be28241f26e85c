"""Quality rules: base counts of every text, and lines labelled as content or boilerplate.

A linear-chain conditional random field scores each line by its own traits and by the
label of the line before; Viterbi decoding picks the best labelling of a whole text. The
share of words in content lines decides whether a document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.labelled import training_sample
from starmart.llm.tables import filter_rows, texts
from starmart.llm.words import _NGRAM, Words, mix, text_slices

# Fewest words, and the largest percentage of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Least share of words in content lines.
MIN_CONTENT = 0.5
# Labelled documents the field is fitted on.
TRAINING_ROWS = 3000
# Longer texts are fitted in runs of this many lines.
_RUN_LINES = 200
_ITERATIONS = 150
# Texts that each text of the rarer label lends a passage to.
_SPLICES = 3

SYMBOLS = "#*$%&|<>"
_WINDOW = 3


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_CLASSES = {
    "symbols": _class(SYMBOLS),
    "upper": _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _class("abcdefghijklmnopqrstuvwxyz"),
    "digits": _class("0123456789"),
    "shouts": _class("!?"),
    "stops": _class(".:;"),
}
N_TRAITS = 12


class TextLines:
    """Counts and line traits of a run of texts; only lines that hold a word count as lines."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = Words(data, offsets)
        n_texts = len(offsets) - 1
        first = words.first
        self.n_words = np.diff(first)
        text_of = np.repeat(np.arange(n_texts), self.n_words)

        def within(flags: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(flags)])

        points = within((data & 0xC0) != 0x80)
        self.word_chars = _sum_runs(points[words.ends] - points[words.starts], first)
        sums = {name: within(table[data]) for name, table in _CLASSES.items()}
        self.n_symbols = np.diff(sums["symbols"][offsets])

        # Words in three-word windows that occur twice or more in their text.
        repeated = np.zeros(len(text_of), bool)
        hashes = words.hashes()
        stutters = np.zeros(len(text_of), bool)
        stutters[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        if len(text_of) >= _WINDOW:
            last = len(hashes) - _WINDOW + 1
            keys = text_of[:last].astype(np.uint64) * _NGRAM[4]
            for k in range(_WINDOW):
                keys = keys + hashes[k:last + k] * _NGRAM[k]
            whole = np.flatnonzero(text_of[:last] == text_of[_WINDOW - 1:])
            _, inverse, counts = np.unique(mix(keys[whole]), return_inverse=True, return_counts=True)
            again = whole[counts[inverse] > 1]
            for k in range(_WINDOW):
                repeated[again + k] = True
        self.n_repeat_words = _sum_runs(repeated, first)

        # A word begins a line if a newline or the text's start lies between it and the last word.
        newlines = np.flatnonzero(data == 0x0A)
        row = np.searchsorted(newlines, words.starts)
        begins = np.ones(len(text_of), bool)
        begins[1:] = (row[1:] != row[:-1]) | (text_of[1:] != text_of[:-1])
        heads = np.flatnonzero(begins)
        self.line_text = text_of[heads]
        bounds = np.concatenate([[-1], newlines, [len(data)]])
        starts = np.maximum(bounds[row[heads]] + 1, offsets[self.line_text])
        ends = np.minimum(bounds[row[heads] + 1], offsets[self.line_text + 1])
        self.line_words = np.diff(np.append(heads, len(text_of)))
        self.first_line = np.searchsorted(self.line_text, np.arange(n_texts + 1))

        duplicate = np.zeros(len(heads), bool)
        if len(heads):
            keys = mix(words.spans(starts, ends) + self.line_text.astype(np.uint64) * _NGRAM[3])
            duplicate[:] = True
            duplicate[np.unique(keys, return_index=True)[1]] = False
        self.n_dup_lines = _sum_runs(duplicate, self.first_line)

        size = np.maximum(ends - starts, 1)
        part = {name: (s[ends] - s[starts]) / size for name, s in sums.items()}
        repeats, same_again = within(repeated), within(stutters)
        tails = np.append(heads, len(text_of))[1:]
        letters = part["upper"] + part["lower"]
        self.traits = np.column_stack([
            np.ones(len(heads)),
            np.minimum(part["symbols"] * 50, 3),
            part["upper"] / np.maximum(letters, 1e-9),
            part["upper"] > 0.5,
            part["digits"] * 5,
            np.minimum(part["shouts"] * 10, 2),
            np.minimum(part["stops"] * 20, 2),
            (repeats[tails] - repeats[heads]) / self.line_words,
            np.minimum((same_again[tails] - same_again[heads]) / self.line_words * 10, 3),
            duplicate,
            np.log1p(self.line_words) / 5,
            np.minimum(size / self.line_words / 10, 3),
        ]).astype(np.float32) if len(heads) else np.empty((0, N_TRAITS), np.float32)


def _sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label field: the score of content over boilerplate, and of each transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, scores: list[float]) -> list[int]:
        """The best labelling of consecutive lines, 1 for content; ties go to content."""
        (same0, to1), (to0, same1) = self.transitions.tolist()
        back = []
        lead = 0.0
        for k, score in enumerate(scores):
            if k:
                into1, into0 = lead + same1 >= to1, lead + to0 >= same0
                back.append((into0, into1))
                lead = (lead + same1 if into1 else to1) - (lead + to0 if into0 else same0)
            lead += score
        label = int(lead >= 0)
        labels = [label] if scores else []
        for before in reversed(back):
            label = int(before[label])
            labels.append(label)
        return labels[::-1]


def fit_field(runs: list[tuple[np.ndarray, np.ndarray]], iterations: int = _ITERATIONS) -> LineField:
    """Fit a field to runs of consecutive lines, traits and labels of each line, by maximum likelihood."""
    weights, transitions = np.zeros(N_TRAITS), np.zeros((2, 2))
    if not runs:
        return LineField(np.eye(1, N_TRAITS)[0], transitions)
    longest = max(len(t) for t, _ in runs)
    order = sorted(range(len(runs)), key=lambda k: -len(runs[k][0]))
    lengths = np.array([len(runs[k][0]) for k in order])
    truth = np.zeros((longest, len(runs)), int)
    traits = np.zeros((longest, len(runs), N_TRAITS))
    seen_pairs = np.zeros((2, 2))
    for column, k in enumerate(order):
        traits[:lengths[column], column], truth[:lengths[column], column] = runs[k]
        np.add.at(seen_pairs, (runs[k][1][:-1], runs[k][1][1:]), 1)
    alive = [int(np.searchsorted(-lengths, -t, "left")) for t in range(longest)]  # runs longer than t
    total = lengths.sum()
    moment = [np.zeros(N_TRAITS), np.zeros((2, 2))]
    speed = [np.zeros(N_TRAITS), np.zeros((2, 2))]
    for step in range(1, iterations + 1):
        scores = np.zeros((longest, len(runs), 2))
        scores[..., 1] = traits @ weights
        ahead = np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, longest):
            n = alive[t]
            ahead[t, :n] = scores[t, :n] + np.logaddexp(ahead[t - 1, :n, :1] + transitions[0],
                                                        ahead[t - 1, :n, 1:] + transitions[1])
        behind = np.zeros_like(scores)
        for t in range(longest - 2, -1, -1):
            n = alive[t + 1]
            after = scores[t + 1, :n] + behind[t + 1, :n]
            behind[t, :n] = np.logaddexp(after[:, :1] + transitions[:, 0], after[:, 1:] + transitions[:, 1])
        norm = np.logaddexp(*(ahead[0] + behind[0]).T)
        slope, pairs = np.zeros(N_TRAITS), np.zeros((2, 2))
        for t in range(longest):
            n = alive[t]
            sure = np.exp(ahead[t, :n, 1] + behind[t, :n, 1] - norm[:n])
            slope += (truth[t, :n] - sure) @ traits[t, :n]
            if t:
                both = (ahead[t - 1, :n, :, None] + transitions + (scores[t, :n] + behind[t, :n])[:, None, :]
                        - norm[:n, None, None])
                pairs -= np.exp(both).sum(0)
        pairs += seen_pairs
        for k, (value, gradient) in enumerate(((weights, slope), (transitions, pairs))):
            gradient = gradient / total - 1e-4 * value
            moment[k] = 0.9 * moment[k] + 0.1 * gradient
            speed[k] = 0.99 * speed[k] + 0.01 * gradient ** 2
            value += 0.1 * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(speed[k] / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights, transitions)


def spliced_runs(texts_lines: list[tuple[int, np.ndarray]], seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs of lines with their labels: every text by itself, and texts with a passage of the other label.

    A text is its label and the traits of its lines. Texts of the rarer label each lend a
    passage to _SPLICES of the others, at any line, so that the field learns where labels change.
    """
    draw = np.random.default_rng(seed)
    runs, by_label = [], ([], [])
    for label, traits in texts_lines:
        for k in range(0, len(traits), _RUN_LINES):
            part = traits[k:k + _RUN_LINES]
            runs.append((part, np.full(len(part), label)))
        if len(traits):
            by_label[label].append(traits)
    rare = int(len(by_label[1]) < len(by_label[0]))
    hosts = by_label[1 - rare]
    for guest in by_label[rare] * _SPLICES if hosts else []:
        host = hosts[draw.integers(len(hosts))][:_RUN_LINES]
        length = draw.integers(1, min(len(guest), _RUN_LINES) + 1)
        start, place = draw.integers(len(guest) - length + 1), draw.integers(len(host) + 1)
        labels = np.full(len(host) + length, 1 - rare)
        labels[place:place + length] = rare
        runs.append((np.concatenate([host[:place], guest[start:start + length], host[place:]]), labels))
    return runs


def train_field(docs: DataFrame, labels: DataFrame, label: str = "quality",
                rows: int = TRAINING_ROWS) -> LineField:
    """Fit a field on at most ``rows`` labelled documents, whole and spliced with one another.

    Every line takes the label of the document it comes from. Without labelled documents,
    every line counts as content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            truth = batch.column(1).to_numpy()
            for first, data, offsets in text_slices(batch.column(2)):
                lines = TextLines(data, offsets)
                bounds = zip(lines.first_line[:-1], lines.first_line[1:], strict=True)
                found = [(int(truth[first + k]), lines.traits[a:b].tobytes()) for k, (a, b) in enumerate(bounds)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.binary())],
                    names=["label", "traits"])

    found = training_sample(docs, labels, label, rows).mapInArrow(run, "label int, traits binary").collect()
    # Sorted, so that reruns splice the same texts.
    return fit_field(spliced_runs([(row["label"], np.frombuffer(row["traits"], np.float32).reshape(-1, N_TRAITS))
                                   for row in sorted(found)]))


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class LineRules:
    """The base rules and the field, with the limits a document must keep to."""

    field: LineField
    min_words: int = MIN_WORDS
    max_repeated_percent: int = MAX_REPEATED_PERCENT
    min_content: float = MIN_CONTENT

    def judge(self, column: pa.Array) -> Iterator[tuple[int, TextLines, np.ndarray, np.ndarray, np.ndarray]]:
        """Per run of texts: first text, counts, which fail the base rules, which stay, content shares."""
        for first, data, offsets in text_slices(column):
            lines = TextLines(data, offsets)
            scores = (lines.traits @ self.field.weights).tolist()
            labels = []
            for a, b in zip(lines.first_line[:-1].tolist(), lines.first_line[1:].tolist(), strict=True):
                labels += self.field.decode(scores[a:b])
            content = _sum_runs(np.array(labels, np.int64) * lines.line_words, lines.first_line)
            share = content / np.maximum(lines.n_words, 1)
            failed = (lines.n_words < self.min_words) | (
                100 * lines.n_repeat_words > self.max_repeated_percent * lines.n_words)
            yield first, lines, failed, ~failed & (share >= self.min_content), share


def apply_rules(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Counts and the verdict of every whole text, one row per document.

    A null, empty or wordless text has zero counts, no content and fails. Repeated rows
    are judged each; extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, lines, failed, kept, share in rules.judge(batch.column(1)):
                counts = [pa.array(getattr(lines, name).astype(np.int64)) for name in _COUNTS]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(kept)), *counts, pa.array(failed), pa.array(kept), pa.array(share)],
                    names=["doc_id", *_COUNTS, "base_failed", "kept", "content_share"])

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in _COUNTS),
                        "base_failed boolean, kept boolean, content_share double"])
    return texts(docs, docs["doc_id"].cast("long").alias("doc_id")).mapInArrow(run, schema)


def keep_content(docs: DataFrame, rules: LineRules) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the rules keep."""
    return filter_rows(docs, lambda column: np.concatenate([kept for *_, kept, _ in rules.judge(column)]))
