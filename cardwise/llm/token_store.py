"""Token ids of a corpus in compact files, in document order.

Ids are stored in patched frame-of-reference blocks: each block subtracts its
minimum and packs the differences at the width that fits most of them; the
few that need more bits keep their missing high bits in an exception list. An
index holds where each block starts, so any range of ids can be read without
unpacking the rest.

Files are written and read by Spark's Parquet source: a row is a segment of
whole documents with their blocks. That gives task commits, retries and any
storage Spark can reach.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.llm.common import bound_batches
from cardwise.llm.bpe_counts import byte_letters
from cardwise.llm.pieces import SPLIT, ChunkTable, blocks, encode_by_piece

BLOCK = 128
# Share of a block's ids that its width must fit; the others are exceptions.
FITTING = 0.9
# A segment takes documents until it has this many ids; one document is never split.
SEGMENT_IDS = 500_000

_PACKED = "mins array<int>, widths binary, starts array<int>, payload binary, patch_at array<int>, patch_high array<int>"
SEGMENTS = f"part int, segment int, n_ids long, doc_ids array<long>, doc_lengths array<long>, {_PACKED}"


@dataclass
class Packed:
    """Packed ids: per block its minimum, width and start in ``payload``; exceptions by place in the segment."""

    mins: np.ndarray
    widths: np.ndarray
    starts: np.ndarray
    payload: np.ndarray
    patch_at: np.ndarray
    patch_high: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    """Pack non-negative ids; the last block is filled up with its own last id."""
    rows = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge" if len(ids) else "empty").reshape(-1, BLOCK).astype("<u4")
    mins = rows.min(axis=1) if len(rows) else np.empty(0, np.uint32)
    above = rows - mins[:, None]
    needed = np.frexp(above.astype(np.float64))[1].astype("<u4")  # bits of each difference
    fit = int(np.ceil(FITTING * BLOCK)) - 1
    widths = np.partition(needed, fit, axis=1)[:, fit] if len(rows) else np.empty(0, np.uint32)
    sizes = widths.astype(np.int64) * BLOCK // 8
    starts = np.cumsum(sizes) - sizes
    payload = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[chosen].view(np.uint8).reshape(-1, BLOCK, 4), axis=2, count=int(width), bitorder="little")
        packed = np.packbits(bits.reshape(len(chosen), -1), axis=1, bitorder="little")
        payload[starts[chosen, None] + np.arange(packed.shape[1])] = packed
    block, at = np.nonzero(needed > widths[:, None])
    return Packed(mins, widths, starts, payload, block * BLOCK + at, above[block, at] >> widths[block])


def unpack(packed: Packed, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive), reading only the blocks that hold them."""
    low, high = first // BLOCK, -(-last // BLOCK)
    widths, starts = packed.widths[low:high], packed.starts[low:high]
    above = np.zeros((len(widths), BLOCK), "<u4")
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        taken = packed.payload[starts[chosen, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(chosen), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(taken, axis=1, bitorder="little").reshape(len(chosen), BLOCK, width)
        above[chosen] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    some = slice(*np.searchsorted(packed.patch_at, [low * BLOCK, high * BLOCK]))
    block, at = np.divmod(packed.patch_at[some] - low * BLOCK, BLOCK)
    above[block, at] += packed.patch_high[some].astype("<u4") << widths[block]
    return (above + packed.mins[low:high, None].astype("<u4")).ravel()[first - low * BLOCK : last - low * BLOCK]


@lru_cache(maxsize=2)
def _library_table(path: str) -> ChunkTable:
    """Chunks encoded by the tokenizers library with the byte-level vocabulary at ``path``.

    The library's model gets piece by piece what its own splitting would hand
    it, which spares most of the time that it takes for short texts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenize, letters = tokenizer.model.tokenize, dict(enumerate(byte_letters()))
    space = letters[ord(" ")]
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    split, split_special = regex.compile(SPLIT).findall, regex.compile(f"({'|'.join(map(regex.escape, special)) or '(?!)'})").split

    def find(chunk: str) -> list[str]:
        # A space and ASCII letters are one piece, and a sign after them is another.
        if chunk[0] == " " and chunk.isascii():
            if chunk[1:].isalpha():
                return [chunk]
            if chunk[1:-1].isalpha() and not chunk[-1].isalnum():
                return [chunk[:-1], chunk[-1]]
        return split(chunk)

    def find_special(chunk: str) -> list[str]:
        parts = split_special(chunk)  # texts and, between them, special tokens
        return [p for part in parts for p in ([part] if part in special else split(part))]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        lengths = np.empty(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            if piece in special:
                found = [special[piece]]
            else:
                # Of the printable ASCII bytes, only the space has another letter.
                plain = piece.isascii() and piece.isprintable()
                found = [t.id for t in tokenize(piece.replace(" ", space) if plain else piece.encode().decode("latin-1").translate(letters))]
            lengths[i] = len(found)
            ids += found
        return np.array(ids, np.int32), lengths

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(chunks)
        return encode_by_piece(chunks, find_special if any(token in joined for token in special) else find, encode)

    return ChunkTable(encode_chunks)


def _segment(part: int, number: int, doc_ids: list, ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    p = pack(flat)
    row = {
        "part": part, "segment": number, "n_ids": len(flat), "doc_ids": doc_ids, "doc_lengths": np.concatenate(lengths),
        "mins": p.mins, "widths": p.widths.astype(np.uint8).tobytes(), "starts": p.starts, "payload": p.payload.tobytes(), "patch_at": p.patch_at, "patch_high": p.patch_high,
    }
    return pa.RecordBatch.from_pylist([row], schema=_ARROW)


_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
_ARROW = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", _LONGS), ("doc_lengths", _LONGS)]
    + [("mins", _INTS), ("widths", pa.binary()), ("starts", _INTS), ("payload", pa.binary()), ("patch_at", _INTS), ("patch_high", _INTS)]
)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id") -> None:
    """Tokenize ``docs`` and write the ids to ``folder`` in ascending order of document id.

    Every document is followed by ``end_id``, so a null or empty text has that
    one id. Documents without an id come first; repeated rows are stored each.
    ``folder`` gets two tables: ``segments`` and ``index``, the place of each
    segment's first id in the whole corpus.
    """
    bound_batches(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, number = _library_table(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths, size = [], [], [], 0
        for batch in batches:
            at = 0
            for block in blocks(t.as_py() for t in batch.column(1)):
                flat, counts = table.tokens(block)
                ids.append(np.insert(flat, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids += batch.column(0)[at : at + len(block)].to_pylist()
                at, size = at + len(block), size + len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield _segment(part, number, doc_ids, ids, lengths)
                    doc_ids, ids, lengths, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield _segment(part, number, doc_ids, ids, lengths)

    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text"))
    ordered = chosen.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    ordered.mapInArrow(encoded, SEGMENTS).write.parquet(f"{folder}/segments")
    _index(_segments(docs.sparkSession, folder)).write.parquet(f"{folder}/index")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENTS).parquet(f"{folder}/segments")


def _index(segments: DataFrame) -> DataFrame:
    """``start`` of each segment: the ids of earlier parts, then those of earlier segments.

    Parts are the partitions of the write, so one window over their totals is small.
    """
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    bases = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    inner = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return segments.select("part", "segment", inner.alias("inner")).join(bases, "part").select("part", "segment", (F.col("base") + F.col("inner")).alias("start"))


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Read the files back: one row per document with its id, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the
    document's ids, end id included, as little-endian unsigned 32-bit integers.
    """
    bound_batches(spark)
    index = spark.read.schema("part int, segment int, start long").parquet(f"{folder}/index")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ints = {k: value[k].values.to_numpy() for k in ("mins", "starts", "patch_at", "patch_high", "doc_lengths")}
                raw = {k: np.frombuffer(value[k].as_py(), np.uint8) for k in ("widths", "payload")}
                packed = Packed(ints["mins"], raw["widths"], ints["starts"], raw["payload"], ints["patch_at"], ints["patch_high"])
                ends = np.cumsum(ints["doc_lengths"])
                flat = unpack(packed, 0, int(ends[-1])).astype("<u4")
                offsets = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(flat.tobytes())])
                starts = pa.array(value["start"].as_py() + ends - ints["doc_lengths"])
                yield pa.RecordBatch.from_arrays([value["doc_ids"].values, starts, ids], names=[id_column, "start", "ids"])

    return _segments(spark, folder).join(index, ["part", "segment"]).mapInArrow(unpacked, f"{id_column} long, start long, ids binary")
