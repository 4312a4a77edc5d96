"""Tokenising many texts at once, each distinct piece of them once.

Texts are cut into pieces where no tokenizer here forms a token across: before
a single space, after a run of ASCII letters and after a single line break.
So the tokens of the pieces, in order, are those of the text.  A slice of a
column has far fewer distinct pieces than pieces.  Only those are encoded; the
ids of every text are then put together by position, in Arrow and numpy.
Nothing is kept from one slice to the next.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roomtrace.llm.text import give_back_memory, run_of

#: Bytes of text whose distinct pieces are encoded together.
SLICE_BYTES = 8 << 20
#: Distinct pieces that are Python objects at one time.
PIECES_AT_ONCE = 16_384

# Bytes by what they may be next to.  White space beyond ASCII starts with one of _WIDE.
_ASCII_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
# ASCII that ends a run of letters; "|" doesn't, as names of special tokens have it.
_ENDS_WORD = ~_LETTER & (np.arange(256) < 0x80) & (np.arange(256) != ord("|"))
_STARTS_PIECE = ~_ASCII_SPACE & ~_WIDE
_ASCII_MARK = ~_ASCII_SPACE & (np.arange(256) < 0x80)

# Letters that no normalisation changes but for their case.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_CHARACTERS = dict(enumerate(byte_characters()))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts start in ``data``; ``offsets`` has the texts' bounds."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[1:-1] = _LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
        cut[1:-2] |= (data[1:-1] == 0x20) & ~_ASCII_SPACE[data[:-2]] & _STARTS_PIECE[data[2:]]
        cut[2:-1] |= (data[1:-1] == 0x0A) & _ASCII_MARK[data[:-2]] & _STARTS_PIECE[data[2:]]
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids of texts, for byte-level vocabularies.

    ``spaced``: the vocabulary keeps case, and a word's token takes the space
    before it.  Otherwise it has lower-case words without white space.
    """

    def __init__(self, tokenizer: Tokenizer, spaced: bool) -> None:
        self.tokenizer, self.model, self.spaced = tokenizer, tokenizer.model, spaced

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one run, and how many each has."""
        runs, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            ids = self._ids(pieces[first:first + PIECES_AT_ONCE].cast(pa.large_string()).to_pylist())
            lengths.append(np.fromiter(map(len, ids), np.int32, len(ids)))
            runs.append(np.fromiter(chain.from_iterable(ids), np.int32, int(lengths[-1].sum())))
        return np.concatenate(runs), np.concatenate(lengths)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.  Plain words go straight to the merges, others through the whole tokenizer."""
        plain = [i for i, piece in enumerate(pieces) if _PLAIN.fullmatch(piece)]
        words = "\n".join([pieces[i] for i in plain])
        words = words if self.spaced else words.replace(" ", "").lower()
        written = words.encode().decode("latin-1").translate(_CHARACTERS).split(_CHARACTERS[0x0A])
        ids: list = [None] * len(pieces)
        for i, word in zip(plain, written):
            ids[i] = [token.id for token in self.model.tokenize(word)]
        others = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(others, self.tokenizer.encode_batch([pieces[i] for i in others],
                                                                add_special_tokens=False)):
            ids[i] = found.ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one run, and where each text's ids start; the last offset ends it."""
        data, offsets = run_of(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        firsts = np.searchsorted(starts, offsets)
        starts = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                       [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        del starts, data
        give_back_memory()
        ids, lengths = self._distinct(pieces.dictionary)
        table = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(ids))
        values, at = flat(table.take(pieces.indices))
        return values, at[firsts].astype(np.int64)


@lru_cache(maxsize=2)
def encoder(definition: str, spaced: bool) -> PieceEncoder:
    """One encoder per worker process for each tokenizer, given as its JSON text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(tokenizer, spaced)


def with_end(values: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after those of each text."""
    return (np.insert(values, offsets[1:], end_id).astype(np.int32, copy=False),
            offsets + np.arange(len(offsets)))


def id_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists in one run, and where each list starts; the last offset ends it."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy()
    return values, offsets - offsets[0]
