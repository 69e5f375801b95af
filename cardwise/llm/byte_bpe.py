"""Byte-level BPE: texts to token ids and back.

Pieces of text are laid out as rows of padded matrices, one matrix per range
of lengths. In each round every row merges its leftmost pair of lowest rank,
found through a hash table of pairs; rows close the gap and leave the matrix
once no pair is left to merge.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise.llm.pieces import SPLIT, ChunkTable, PairTable, blocks, encode_by_piece, gather

PAD = -1
WIDTHS = (4, 8, 16, 32, 64, 128)
MATRIX_CELLS = 1 << 20


class ByteBpe:
    """Encoder and decoder for one file of ranks (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pairs = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT)
        by_rank = dict(zip(self.ranks.values(), self.ranks))
        tokens = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.table = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_by_piece(chunks, self.split.findall, lambda pieces: self.encode_pieces([p.encode() for p in pieces]))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each."""
        parts: list[np.ndarray | None] = [None] * len(pieces)
        waiting: dict[int, list[int]] = {w: [] for w in WIDTHS}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                parts[i] = np.array([rank], np.int32)
            elif len(piece) > WIDTHS[-1]:
                parts[i] = self._merge_long(piece)
            else:
                waiting[next(w for w in WIDTHS if len(piece) <= w)].append(i)
        for width, rows in waiting.items():
            step = MATRIX_CELLS // width
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                for i, ids in zip(some, self._merge_matrix([pieces[i] for i in some], width)):
                    parts[i] = ids
        lengths = np.array([len(p) for p in parts], np.int64)
        return (np.concatenate(parts) if parts else np.empty(0, np.int32)), lengths

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        sizes = np.array([len(p) for p in pieces], np.int64)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full(inside.shape, PAD, np.int32)
        ids[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.get(ids[:, :-1], ids[:, 1:])
        left = np.arange(len(pieces))
        out: list[np.ndarray] = [ids[:0, 0]] * len(pieces)
        while len(left):
            at = ranks.argmin(axis=1)  # the first of equal minima: the leftmost pair
            rows = np.arange(len(left))
            lowest = ranks[rows, at]
            done = lowest == PairTable.MISSING
            if done.any():
                for row, n in zip(np.flatnonzero(done), sizes[left[done]]):
                    out[left[row]] = ids[row, :n].copy()
                live = ~done
                ids, ranks, left, at, lowest = ids[live], ranks[live], left[live], at[live], lowest[live]
                rows = np.arange(len(left))
                if not len(left):
                    break
            ids[rows, at] = lowest
            # Close the gap: drop the pair's second id, and the rank of the pair itself.
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(left), -1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, at] = False
            ranks = ranks[keep].reshape(len(left), -1)
            sizes[left] -= 1
            if not ranks.shape[1]:
                for row, i in enumerate(left):
                    out[i] = ids[row].copy()
                break
            before = at > 0
            ranks[rows[before], at[before] - 1] = self.pairs.get(ids[rows[before], at[before] - 1], lowest[before])
            after = at < ranks.shape[1]
            ranks[rows[after], at[after]] = self.pairs.get(lowest[after], ids[rows[after], at[after] + 1])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with the pairs in a heap by rank and place."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        heap = [(int(r), i) for i, r in enumerate(self.pairs.get(ids[:-1], ids[1:])) if r != PairTable.MISSING]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        current = dict((i, r) for r, i in heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone] = rank, PAD
            current.pop(gone, None)
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for at in (before[i], i):
                if at < 0:
                    continue
                current.pop(at, None)
                if after[at] < n and (r := self._rank_of(ids[at], ids[after[at]])) is not None:
                    current[at] = r
                    heapq.heappush(heap, (r, at))
        return np.array([x for x in ids if x != PAD], np.int32)

    def _rank_of(self, left: int, right: int) -> int | None:
        a, b = (self.token_bytes[self.token_starts[x] : self.token_starts[x] + self.token_lengths[x]].tobytes() for x in (left, right))
        return self.ranks.get(a + b)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for ``path``, built once per worker process."""
    return ByteBpe(path)


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of every text, an ``array<int>``; empty for a null or empty text.

    Special tokens have no meaning here: their strings are ordinary text.
    ``ranks_file`` must be readable on every worker. Letters and digits are
    told apart by the ``regex`` library's version of Unicode.
    """

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        bpe = load(ranks_file)
        # Copies of a text in one batch are encoded once.
        distinct = pc.fill_null(texts, "").dictionary_encode()
        parts = [bpe.table.tokens(block) for block in blocks(t.as_py() for t in distinct.dictionary)]
        ids = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, np.int32)
        ends = np.cumsum(np.concatenate([[0], *[p[1] for p in parts]]))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)).take(distinct.indices)

    return bpe_encode(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that the token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def bpe_decode(rows: pa.Array) -> pa.Array:
        bpe = load(ranks_file)
        return pa.array([None if r.values is None else bpe.decode(r.values.to_numpy(zero_copy_only=False)) for r in rows], pa.binary())

    return bpe_decode(ids)
