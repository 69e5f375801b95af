"""Token counts under a byte-level BPE vocabulary, without keeping the tokens.

All pieces of a batch lie one after another in a flat array. In each round
every piece merges its lowest-ranked pair wherever it occurs, all at once;
pieces with nothing left to merge leave, and what survives of them is their
token count.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise.llm.pieces import SPLIT, ChunkTable, PairTable, blocks, sums


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others take the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeCounter:
    """Counts tokens as the vocabulary's own library does, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        table = np.array([(vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(merges)], np.int32).reshape(-1, 3)
        self.pairs = PairTable(*table.T)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.bytes = np.array([vocab[c] for c in byte_letters()], np.int32)
        self.split = regex.compile(SPLIT)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.table = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Only lengths matter here, so the ids are left out."""
        pieces: list[bytes] = []
        counts = np.empty(len(chunks), np.int64)
        specials = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            parts = self.special.split(chunk)
            specials[i] = len(parts) - 1
            found = [piece.encode() for part in parts for piece in self.split.findall(part)]
            counts[i] = len(found)
            pieces += found
        lengths = sums(self.count_pieces(pieces), counts) + specials
        return np.empty(0, np.int32), lengths

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece once no pair can be merged."""
        left = np.array([len(p) for p in pieces], np.int64)
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), left)
        while len(ids) > 1:
            ranks = np.full(len(ids), PairTable.MISSING, np.int32)
            inner = owner[:-1] == owner[1:]
            ranks[:-1][inner] = self.pairs.get(ids[:-1][inner], ids[1:][inner])
            starts = np.flatnonzero(np.concatenate([[True], ~inner]))
            lowest = np.minimum.reduceat(ranks, starts)
            per_symbol = np.repeat(lowest, np.diff(np.append(starts, len(ids))))
            live = per_symbol != PairTable.MISSING
            merge = live & (ranks == per_symbol)
            # In a run such as a a a the pairs overlap: every second one merges, from the left.
            at = np.arange(len(ids))
            run_start = np.maximum.accumulate(np.where(merge & ~np.concatenate([[False], merge[:-1]]), at, 0))
            merge &= (at - run_start) % 2 == 0
            ids[merge] = self.merged[ranks[merge]]
            gone = np.concatenate([[False], merge[:-1]])
            left -= np.bincount(owner[gone], minlength=len(left))
            ids, owner = ids[live & ~gone], owner[live & ~gone]
        return left


@lru_cache(maxsize=2)
def load(path: str) -> BpeCounter:
    """The counter for ``path``, built once per worker process."""
    return BpeCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of every text as a ``long``; 0 for a null or empty text.

    Nothing is added at either end. A special token's string inside a text
    counts as that one token.
    """

    @F.arrow_udf("long")
    def bpe_count(texts: pa.Array) -> pa.Array:
        counter = load(tokenizer_file)
        return pa.array(np.concatenate([np.empty(0, np.int64), *[counter.table.count(b) for b in blocks(t.as_py() for t in texts)]]))

    return bpe_count(text)
