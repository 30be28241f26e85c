"""Token counts under a unigram vocabulary, without building the tokens.

A text's best segmentation has the highest sum of piece scores. An Aho-Corasick automaton
lists every vocabulary piece that ends at each character; dynamic programming keeps the
best score and its number of pieces per position. Ties, unknown characters and byte
fallback follow the tokenizer, so counts equal the length of its output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from starmart.llm.tables import texts

SPACE = "▁"
# Words remembered by one worker; when full, the memory starts over.
REMEMBERED = 400_000
_LONGEST_REMEMBERED = 48
# How far an unknown character scores below the lowest piece.
_UNKNOWN_PENALTY = 10.0


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter(dict):
    """Maps a word, with its leading space sign, to its number of pieces."""

    def __init__(self, pieces: Sequence[tuple[str, float]], remembered: int = REMEMBERED):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - _UNKNOWN_PENALTY
        known = {piece for piece, _ in pieces}
        self._bytes = all(f"<0x{b:02X}>" in known for b in range(256))
        self._remembered = remembered

    def __missing__(self, word: str) -> int:
        count = self._best_count(word)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= self._remembered:
                self.clear()
            self[word] = count
        return count

    def _best_count(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._automaton.iter(word):
            ending[end].append(piece)
        # Per position: best score, pieces so far, whether the last piece is unknown.
        best = [(0.0, 0, False)]
        for end, pieces in enumerate(ending, 1):
            found = None
            single = False
            # Longest piece first: of equal scores, the one that starts earliest stays.
            for length, score in sorted(pieces, reverse=True):
                before = best[end - length]
                single |= length == 1
                if found is None or before[0] + score > found[0]:
                    found = (before[0] + score, before[1] + 1, False)
            if not single:
                before = best[end - 1]
                if found is None or before[0] + self._unknown > found[0]:
                    # Neighbouring unknown characters are one piece, or one for each byte.
                    more = len(word[end - 1].encode()) if self._bytes else int(not before[2])
                    found = (before[0] + self._unknown, before[1] + more, True)
            best.append(found)
        return best[-1][1]

    def count(self, text: str) -> int:
        """Tokens of a whole text whose words each start with a space sign."""
        if not text:
            return 0
        words = text.split(" ")
        if SPACE in text:
            words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            words = words[1:]  # the text brings its own first space sign
        return sum(map(self.__getitem__, [SPACE + w for w in words]))


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]]) -> DataFrame:
    """Number of tokens of every whole text: doc_id, n_chars, n_tokens.

    A null or empty text has none. Repeated rows are counted each; extra columns are
    ignored; no documents give no rows.
    """
    pieces = list(pieces)
    counters: list[PieceCounter] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not counters:
            counters.append(PieceCounter(pieces))
        for batch in batches:
            found = [t.as_py() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in found], pa.int64()),
                 pa.array(list(map(counters[0].count, found)), pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"])

    return texts(docs, docs["doc_id"].cast("long").alias("doc_id")).mapInArrow(
        run, "doc_id long, n_chars long, n_tokens long")
