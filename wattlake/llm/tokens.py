"""Token ids of whole Arrow batches for word vocabularies, each distinct word encoded once.

Tokenizers that lower-case, drop white space and never join words across it give every
word the same ids wherever it stands. Text is cut into such pieces; a piece goes
through the tokenizer when a Python worker first meets it, and its ids are looked up
from then on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattlake.llm.words import SPACE, slices, span_hashes

# Spark runs a worker per core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Distinct pieces that one worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Stands between pieces that are encoded together; a word of its own.
_BREAK = "\x00"

_PLAIN, _MARK, _OTHER = 1, 2, 3
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[ord("a") : ord("z") + 1] = _PLAIN


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of lower-cased text that can be encoded one by one.

    Cuts lie at white space, between a letter and an ASCII mark or digit after it, and
    between such a mark and an ASCII letter after it, except after an apostrophe, which
    may open an ending such as 's. Letters are a-z and the accented Latin-1 letters.
    """
    kind = _KIND[data]
    if len(data) > 1:
        lead = np.flatnonzero(data[:-1] == 0xC3)
        letter = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kind[letter] = kind[letter + 1] = _PLAIN
    kind[SPACE[data]] = 0
    cut = np.empty(len(data) + 1, bool)
    cut[0] = cut[-1] = True
    before, after = kind[:-1], kind[1:]
    cut[1:-1] = (
        (before == 0)
        | (after == 0)
        | ((before == _PLAIN) & (after == _MARK))
        | ((before == _MARK) & (after == _PLAIN) & (data[:-1] != ord("'")) & (data[1:] < 0x80))
    )
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1] & (kind > 0))
    return starts, np.flatnonzero(cut[1:] & (kind > 0)) + 1


class WordEncoder:
    """Ids of texts under the tokenizer file ``path``; special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        apart = [i for w in ("It", "is") for i in self._plain(w)]
        if self._plain(" It \t is ") != apart or self._plain("it is") != apart:
            raise ValueError(f"{path}: not a vocabulary of lower-case words apart from white space")
        self.between = self._plain(_BREAK)
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, counts = [], []
        odd = [_BREAK.encode() in p for p in pieces] if len(self.between) == 1 else [True] * len(pieces)
        together = [p.decode() for p, o in zip(pieces, odd, strict=True) if not o]
        blocks = [
            f" {_BREAK} ".join(together[i : i + 256]) + f" {_BREAK}" for i in range(0, len(together), 256)
        ]
        joined = self.tokenizer.encode_batch_fast(blocks, add_special_tokens=False) if blocks else []
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in joined]) if joined else np.zeros(0, np.uint32)
        ends = np.flatnonzero(flat == self.between[0])
        sizes = np.diff(ends, prepend=-1) - 1
        ids.append(np.delete(flat, ends))
        counts.append(sizes)
        for p in (p for p, o in zip(pieces, odd, strict=True) if o):
            ids.append(np.array(self._plain(p.decode()), np.uint32))
            counts.append([len(ids[-1])])
        odd = np.array(odd, bool)
        hashes = np.concatenate([hashes[~odd], hashes[odd]])
        count = np.concatenate(counts).astype(np.int32)
        first = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate([self.pool, *ids])
        order = np.argsort(hashes)
        places = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, places, hashes[order])
        self.first = np.insert(self.first, places, first[order])
        self.count = np.insert(self.count, places, count[order])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per run of rows: ids, each row's offsets into them, and for every piece its
        first byte within the run and its number of ids. NULL texts are empty."""
        for _, data, offsets in slices(texts):
            starts, ends = piece_spans(data, offsets)
            hashes = span_hashes(data, starts, ends)
            distinct, one, piece = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            at = np.searchsorted(self.known, distinct)
            missing = np.append(self.known, 0)[at] != distinct
            missing |= at == len(self.known)
            if missing.any():
                raw = data.tobytes()
                new = one[missing]
                spans = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
                self._learn(distinct[missing], [raw[a:b] for a, b in spans])
                at = np.searchsorted(self.known, distinct)
            at = at[piece]
            count = self.count[at]
            upto = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
            places = np.repeat(self.first[at] - upto[:-1], count) + np.arange(upto[-1])
            yield self.pool[places], upto[np.searchsorted(starts, offsets)], starts, count


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file, so that its words last over tasks."""
    return WordEncoder(path)
