"""Texts as sequences of known pieces, so that each piece is tokenized once.

Byte-level vocabularies split a text by a pattern that never lets a token
run from a printed character into following white space. A text can thus be
cut before every run of white space, and the parts ("chunks") tokenized on
their own. Natural text repeats its chunks, which makes a table of chunks
already tokenized worth far more than a fast tokenizer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

# All characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# The split pattern of the vocabularies: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are handled in blocks of about so many characters, and the table drops its
# rare chunks once all of them hold so many: that bounds a worker's memory.
BLOCK_CHARS = 1_000_000
TABLE_CHARS = 6_000_000


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``BLOCK_CHARS`` characters; null becomes an empty text."""
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class ChunkTable:
    """Token ids of chunks, filled as texts bring new ones.

    ``encode`` maps a list of chunks to all their ids and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.rows: defaultdict[str, int] = defaultdict()
        self.rows.default_factory = self.rows.__len__  # an unknown chunk takes the next row
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)
        self.chars = 0

    def _drop_rare(self) -> None:
        """Keep the chunks used most, up to half the table's size, and none used only once of late."""
        chunks = list(self.rows)
        chars = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(-self.uses, kind="stable")
        kept = np.sort(order[(self.uses[order] > 1) & (np.cumsum(chars[order]) <= TABLE_CHARS // 2)])
        self.rows.clear()
        self.rows.update((chunks[row], i) for i, row in enumerate(kept.tolist()))
        if len(self.ids):
            self.ids = gather(self.ids, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = self.uses[kept] // 2
        self.chars = int(chars[kept].sum())

    def _add(self, chunks: list[str]) -> None:
        ids, lengths = self.encode(chunks)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.uses = np.concatenate([self.uses, np.zeros(len(chunks), np.int64)])
        self.chars += sum(map(len, chunks))

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all chunks of ``texts``, and the number of chunks of each text."""
        chunks: list[str] = []
        counts = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = CHUNK.findall(text)
            counts[i] = len(found)
            chunks += found
        if self.chars > TABLE_CHARS:
            self._drop_rare()
        known = len(self.rows)
        rows = np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))
        if new := len(self.rows) - known:
            self._add(list(islice(reversed(self.rows), new))[::-1])
        self.uses += np.bincount(rows, minlength=len(self.uses))
        return rows, counts

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` one after another, and the number of ids of each text."""
        rows, counts = self._look_up(texts)
        lengths = self.lengths[rows]
        return gather(self.ids, self.starts[rows], lengths), sums(lengths, counts)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        rows, counts = self._look_up(texts)
        return sums(self.lengths[rows], counts)


def encode_by_piece(
    chunks: list[str], split: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``chunks`` one after another and the number of ids of each, with every distinct piece encoded once."""
    rows: dict[str, int] = {}
    order: list[int] = []
    counts = np.empty(len(chunks), np.int64)
    for i, chunk in enumerate(chunks):
        found = split(chunk)
        counts[i] = len(found)
        order += [rows.setdefault(piece, len(rows)) for piece in found]
    ids, lengths = encode(list(rows))
    picked = np.array(order, np.int64)
    starts = np.cumsum(lengths) - lengths
    return gather(ids, starts[picked], lengths[picked]), sums(lengths[picked], counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``counts`` values; 0 for an empty group."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class PairTable:
    """Hash table from pairs of token ids to a value, looked up for whole arrays at once."""

    EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
    MISSING = np.int32(2**31 - 1)

    def __init__(self, left: np.ndarray, right: np.ndarray, value: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(left)) * 8))))
        self.keys = np.full(1 << self.bits, self.EMPTY)
        self.values = np.full(1 << self.bits, self.MISSING, np.int32)
        keys = self._key(left, right)
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == self.EMPTY]
            self.keys[slots[free]] = keys[free]  # of several at one slot the last stays
            done = self.keys[slots[todo]] == keys[todo]
            self.values[slots[todo[done]]] = value[todo[done]]
            todo = todo[~done]
            slots[todo] = (slots[todo] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The values of the pairs, ``MISSING`` for unknown ones and where an id is negative."""
        shape = left.shape
        keys = self._key(left.ravel() & 0x7FFFFFFF, right.ravel() & 0x7FFFFFFF)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], self.MISSING)
        open_ = np.flatnonzero((found != keys) & (found != self.EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != self.EMPTY)]
        return out.reshape(shape)
