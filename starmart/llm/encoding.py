"""Exact byte-pair encoding of whole texts, a batch at a time, remembering the chunks it has seen.

Byte-level tokenizers cut a text into words, runs of signs and runs of white space
before they merge bytes, and never merge across such a cut. So a text can be cut there,
its chunks encoded one by one and their ids joined without changing the result. Words
recur: Arrow finds the different words of a batch, only those are cut into chunks, and
only chunks not seen before are encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Chunks remembered by one worker; when there are more, those seen only once are forgotten.
REMEMBERED = 300_000
# Characters of the texts that are encoded together.
BATCH_CHARACTERS = 4_000_000

# Stands where a text is cut before a word; texts that hold it are encoded in one piece.
_CUT = "\x1c"
# A word with the space before it; signs with the word behind them, as in 't; white
# space up to the character that the next chunk takes.
_CHUNK = re.compile(rf"{_CUT}| ?[^\W_]+| ?(?:[^\s\w]|_)+[^\W_]*|[^\S{_CUT}]+(?!\S)|[^\S{_CUT}]+")
# Separators that only one of the two libraries counts as white space.
_RARE = ("\x1c", "\x1d", "\x1e", "\x1f")
# A space that does not begin a word, and one that does.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_SPACE = re.compile(r" (?=\S)")


def _byte_letters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in visible else next(others)) for byte in range(256)}


class _Chunks:
    """The ids of the chunks seen so far, which lie one behind the other by the chunks' numbers."""

    def __init__(self, tokenizer: Tokenizer, remembered: int):
        self._tokenizer, self._merge, self._remembered = tokenizer, tokenizer.model.tokenize, remembered
        # Line breaks stand between words that are translated together.
        self._letters = _byte_letters() | {10: "\n"}
        self._keep([])

    def _keep(self, chunks: list[str]) -> None:
        """Forget all but ``chunks``; the cut has the number 0 and no ids."""
        kept = self.ids().take(pa.array([self._numbers[c] for c in chunks], pa.int32())) if chunks else None
        self._ids = array("i", kept.values.to_numpy().tobytes() if chunks else b"")
        self._ends = array("i", [0, *(kept.offsets.to_pylist() if chunks else [0])])
        self._numbers = {_CUT: 0} | dict(zip(chunks, range(1, len(chunks) + 1), strict=True))
        self._repeated = np.zeros(len(self._numbers), bool)

    def _make_room(self) -> None:
        """When many chunks are remembered, keep those that more than one batch held; long ones count more."""
        if max(len(self._numbers), len(self._ids) // 8) >= self._remembered:
            kept = [chunk for chunk, number in self._numbers.items() if number and self._repeated[number]]
            self._keep(kept if len(kept) < 0.7 * self._remembered else [])

    def numbers(self, chunks: list[str]) -> np.ndarray:
        """The number of every chunk; those not known yet are encoded first."""
        self._make_room()
        known = len(self._numbers)
        new = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self._numbers]
        # One word is not cut further, so its bytes go straight to the merges.
        words = [chunk for chunk in new if chunk.removeprefix(" ").isalpha()]
        letters = "\n".join(words).encode().decode("latin-1").translate(self._letters).split("\n") if words else []
        self._add(words, ([t.id for t in tokens] for tokens in map(self._merge, letters)))
        others = [chunk for chunk in new if chunk not in self._numbers]
        self._add(others, (self._tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in others))
        numbers = np.fromiter(map(self._numbers.__getitem__, chunks), np.int32, len(chunks))
        self._repeated = np.concatenate([self._repeated, np.zeros(len(new), bool)])
        self._repeated[numbers[numbers < known]] = True
        return numbers

    def _add(self, chunks: list[str], encoded: Iterable[list[int]]) -> None:
        first = len(self._numbers)
        for ids in encoded:
            self._ids.extend(ids)
            self._ends.append(len(self._ids))
        self._numbers.update(zip(chunks, range(first, first + len(chunks)), strict=True))

    def ids(self) -> pa.ListArray:
        """The ids of every chunk, by its number."""
        return pa.ListArray.from_arrays(pa.array(np.array(self._ends)), pa.array(np.array(self._ids)))


def _joined(parts: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Lists joined to longer ones; ``bounds`` are the places in ``parts`` where those begin and end."""
    return pa.ListArray.from_arrays(pa.array(parts.offsets.to_numpy()[bounds]), parts.values)


class Encoder:
    """Encodes whole texts to the ids that the tokenizer gives for each in one piece."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self._tokenizer = Tokenizer.from_file(path)
        self._uncut = (*_RARE, *(t.content for t in self._tokenizer.get_added_tokens_decoder().values()))
        self._chunks = _Chunks(self._tokenizer, remembered)

    def encode(self, text: str) -> bytes:
        """The token ids of one text, as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text])).astype("<u4").tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of every text, in order."""
        batch, held = [], 0
        for text in texts:
            batch.append(text)
            held += len(text)
            if held >= BATCH_CHARACTERS:
                yield from self._encode(batch)
                batch, held = [], 0
        if batch:
            yield from self._encode(batch)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole, cut = {}, []
        for k, text in enumerate(texts):
            if any(s in text for s in self._uncut):
                whole[k] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
                text = ""
            cut.append(_WORD_SPACE.sub(f"{_CUT} ", text) if _LOOSE_SPACE.search(text) else text.replace(" ", f"{_CUT} "))
        words = pc.split_pattern(pa.array(cut, pa.string()), _CUT)
        different = words.values.dictionary_encode()
        ids = _joined(self._words(different.dictionary).take(different.indices), words.offsets.to_numpy())
        values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        for k in range(len(texts)):
            yield whole[k] if k in whole else values[bounds[k]:bounds[k + 1]]

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of every word."""
        one = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        chunks = _CHUNK.findall(pc.binary_join(one, _CUT)[0].as_py())
        numbers = self._chunks.numbers(chunks)
        bounds = np.concatenate([[0], np.flatnonzero(numbers == 0), [len(numbers)]])
        return _joined(self._chunks.ids().take(pa.array(numbers)), bounds)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
