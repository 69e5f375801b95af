"""Text scores from a hierarchical Pitman-Yor language model.

Words are dishes. There is one restaurant for every preceding word, and all of
them order from a shared parent, the restaurant of all words. A word's
customers in a restaurant sit at tables; each table is one customer of the
parent. Who sits where is unknown and is sampled: in every pass, all customers
of a word in a restaurant get up and are seated again, given the tables of all
others. Only the number of tables matters to the model, and its distribution
is known, so that a million customers are seated in one draw. Predictive
probabilities are averaged over several samples.

The corpus is first stored as blocks of documents whose words are numbered
within the block. From then on only distinct words and distinct pairs of words
of blocks travel, as sorted and compressed keys, and answers come back in the
order of the keys. Most pairs occur once in a corpus: they need no sampling, so
that only their number for each word enters the model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.common import bound_batches, discard, store

# No word holds a space, so its hash can stand for the end of a text. It also precedes every text.
END = b" "
BLOCK_WORDS = 2_000_000

CONCENTRATION = 1.0
# Sampling passes over all words; the first ones only settle the seating.
PASSES, SETTLING = 4, 1
KEPT = PASSES - SETTLING
# Up to so many customers, ways to seat them are counted by recursion, beyond by an integral over so many nodes.
FEW, NODES = 256, 48
# Log weights of seatings that a worker keeps for each limit on tables.
WAYS_KEPT = 4_000_000
# Numbers of tables are considered until their log weight is this far below the best.
NEGLIGIBLE = 35.0

_BLOCKS = "block long, ids array<long>, held array<boolean>, lengths array<int>, tokens binary, words binary"
# What is known of a word: its count, the guests of the restaurant it names, and for each sample the
# tables it is served at and those of its restaurant. Whole numbers, mostly small, take little room.
_FACTS = ["c", "guests", *[f"served{i}" for i in range(KEPT)], *[f"tables{i}" for i in range(KEPT)]]


class Seating(NamedTuple):
    """What turns the numbers of customers and tables into probabilities, for columns and arrays alike."""

    discount: float
    parent_discount: float
    all_served: list[int]
    tokens: int
    distinct: int

    def chance(self, sample: int, served):
        """Probability in the parent of a word served at so many tables."""
        return (served - self.parent_discount) / (CONCENTRATION + self.all_served[sample])

    def unknown(self, sample: int) -> float:
        """Probability in the parent of a word never seen."""
        return (CONCENTRATION + self.parent_discount * self.distinct) / (CONCENTRATION + self.all_served[sample])

    def share(self, tables, guests):
        """The parent's share in a restaurant."""
        return (CONCENTRATION + self.discount * tables) / (guests + CONCENTRATION)

    def own(self, n, sum_t, guests):
        """What a restaurant itself adds to a word with ``n`` customers and ``sum_t`` tables in all samples."""
        return (n - self.discount * sum_t / KEPT) / (guests + CONCENTRATION)


def _blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents as numbered words, in blocks of about ``BLOCK_WORDS``."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32()))]
            + [(c, pa.binary()) for c in ("tokens", "words")]
        )
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ids, held, lengths, tokens, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            words = list(numbers)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            values = [part << 32 | count, ids, held, np.concatenate(lengths), _pack(np.concatenate(tokens)), hashes.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            names, codes, ends = _coded(batch["text"])
            doc_ids, is_held = batch["doc_id"].to_pylist(), batch["held"].to_pylist()
            first = 0
            while first < len(ends):
                start = ends[first - 1] if first else 0
                last = min(len(ends), 1 + int(np.searchsorted(ends, start + BLOCK_WORDS - size)))
                of_texts = codes[start : ends[last - 1]]
                used = np.flatnonzero(np.bincount(of_texts, minlength=len(names)))
                number = np.zeros(len(names), np.int32)
                number[used] = [numbers[names[i]] for i in used]
                tokens.append(number[of_texts])
                ids += doc_ids[first:last]
                held += is_held[first:last]
                lengths.append(np.diff(ends[first:last], prepend=start))
                size += len(of_texts)
                first = last
                if size >= BLOCK_WORDS:
                    yield block()
                    numbers.clear()
                    ids, held, lengths, tokens, size, count = [], [], [], [], 0, count + 1
        if ids:
            yield block()

    return store(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held")).mapInArrow(numbered, _BLOCKS), "lm-blocks")


def _coded(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some texts, all their words as places in that list with ``END`` after each text, and where each text ends."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = split.flatten().dictionary_encode()
    names, codes = found.dictionary.cast(pa.binary()).to_pylist(), found.indices.to_numpy()
    # White space at either end of a text leaves an empty string there.
    word = codes != names.index(b"") if b"" in names else np.ones(len(codes), bool)
    ends = np.append(0, np.cumsum(word))[split.offsets.to_numpy()[1:]]
    return [*names, END], np.insert(codes[word], ends, len(names)), ends + np.arange(1, len(ends) + 1)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: all lowest bytes, then all second bytes and so on, as the high ones are alike."""
    planes = np.ascontiguousarray(numbers.astype(np.int64, copy=False)).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return planes.T.copy().view(np.int64).ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *[_unpack(x.as_py()) for x in column]])


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending unsigned keys by their differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed).view(np.uint64), dtype=np.uint64)


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for the hashes of two words."""
    key = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _bucket(key: Column, buckets: int) -> Column:
    """The bucket that ``_cuts`` puts a key in."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * F.lit(buckets).cast("long"), 32).cast("int")


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of hashes starts in ascending ``keys``, and the end."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block, each with the word before as one number, the hashes of its words and the length of each text.

    A pair's number is that of the word before times the number of words, plus
    that of the word.
    """
    lengths = np.array(row["lengths"], np.int64)
    tokens = _unpack(row["tokens"])
    words = np.frombuffer(row["words"], np.int64)
    pairs = tokens.copy()
    # Every text closes with an end, which is thus also the word before the next text.
    pairs[1:] += tokens[:-1] * len(words)
    pairs[0] += tokens[lengths[0] - 1] * len(words)
    return tokens, pairs, words, lengths


def _distinct(pairs: np.ndarray, lengths: np.ndarray, held: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a block, ascending, and how often each occurs in its training texts."""
    ordered = np.sort(2 * pairs + np.repeat(~np.array(held, bool), lengths))
    starts = np.flatnonzero(np.diff(ordered >> 1, prepend=-1))
    return ordered[starts] >> 1, np.add.reduceat(ordered & 1, starts)


def _keys_of(seen: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of a block's distinct pairs ``seen``, and the place of each in ``seen``."""
    keys = _pair_keys(words[seen // len(words)], words[seen % len(words)])
    order = np.argsort(keys)
    return keys[order], order


_TEXTS = ["block", "held", "lengths", "tokens", "words"]


def _pair_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """How often the pairs of each block occur in all training texts.

    A row per ``block`` and ``bucket`` of its pairs. ``answer`` has twice the
    count for each pair in ascending order of keys, plus one in the first block
    that trains with it. ``keys`` are those of pairs that occur more than once.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, pairs, words, lengths = _read(row)
                seen, n = _distinct(pairs, lengths, row["held"])
                keys, order = _keys_of(seen, words)
                cuts = _cuts(keys, buckets)
                parts = [(_pack_keys(keys[a:b]), _pack(n[order[a:b]])) for a, b in zip(cuts, cuts[1:])]
                columns = [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, row["block"])), *[pa.array(x, pa.binary()) for x in zip(*parts)]]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "keys", "n"])

    def summed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [_unpack_keys(x.as_py()) for x in rows["keys"]]
        n = _unpack_all(rows["n"])
        at = np.unique(np.concatenate(keys), return_inverse=True)[1]
        total = np.bincount(at, weights=n).astype(np.int64)[at]
        trained, first = np.flatnonzero(n), np.zeros(len(n), np.int64)
        first[trained[np.unique(at[trained], return_index=True)[1]]] = 1
        ends = np.cumsum([len(k) for k in keys])[:-1]
        answers = [_pack(x) for x in np.split(2 * total + first, ends)]
        often = [_pack_keys(k[t > 1]) for k, t in zip(keys, np.split(total, ends))]
        return pa.Table.from_arrays([rows["block"], rows["bucket"], pa.array(answers, pa.binary()), pa.array(often, pa.binary())], names=["block", "bucket", "answer", "keys"])

    rows = blocks.select(_TEXTS).mapInArrow(asked, "bucket int, block long, keys binary, n binary")
    return rows.groupBy("bucket").applyInArrow(summed, "block long, bucket int, answer binary, keys binary")


def _training_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """How often (``n``) each ``word`` follows each ``context``, the word before, if more than once.

    Pairs that occur once are counted by words, in rows without a context:
    ``n`` of them end in the word, ``begun`` begin with it.
    """

    def named(texts: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = texts.to_pylist()
        _, pairs, words, lengths = _read(row)
        seen, _ = _distinct(pairs, lengths, row["held"])
        _, order = _keys_of(seen, words)
        answer = _unpack_all(answers.sort_by("bucket")["answer"])
        seen, n = seen[order][answer % 2 == 1], answer[answer % 2 == 1] // 2
        context, word = np.divmod(seen, len(words))
        ended, begun = (np.bincount(x[n == 1], minlength=len(words)) for x in (word, context))
        some = np.flatnonzero(ended + begun)
        often = n > 1
        columns = [
            pa.concat_arrays([pa.array(words[context[often]]), pa.nulls(len(some), pa.int64())]),
            *[pa.array(np.concatenate(x)) for x in ((words[word[often]], words[some]), (n[often], ended[some]), (np.zeros(often.sum(), np.int64), begun[some]))],
        ]
        return pa.Table.from_arrays(columns, names=["context", "word", "n", "begun"])

    answers = counts.select("block", "bucket", "answer").groupBy("block")
    return blocks.select(_TEXTS).groupBy("block").cogroup(answers).applyInArrow(named, "context long, word long, n long, begun long")


def _answers(questions: DataFrame, known: DataFrame, facts: list[str], buckets: int) -> DataFrame:
    """The ``facts`` of each ``key`` that blocks ask for, one fact after another; 0 for unknown keys."""

    def answered(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = np.append(known["key"].to_numpy().view(np.uint64), np.uint64(0))
        order = np.argsort(keys[:-1])
        values = np.array([known[f].to_numpy()[order] for f in facts]).reshape(len(facts), -1)
        values = np.column_stack([values, np.zeros(len(facts), np.int64)])
        keys[:-1] = keys[order]
        out = []
        for row in asked["keys"]:
            wanted = _unpack_keys(row.as_py())
            at = np.searchsorted(keys[:-1], wanted)
            at[keys[at] != wanted] = len(order)
            out.append(_pack(values[:, at].ravel()))
        return pa.Table.from_arrays([asked["block"], asked["bucket"], pa.array(out, pa.binary())], names=["block", "bucket", "answer"])

    rows = known.select(_bucket(F.col("key"), buckets).alias("bucket"), "key", *facts)
    return questions.groupBy("bucket").cogroup(rows.groupBy("bucket")).applyInArrow(answered, "block long, bucket int, answer binary")


@lru_cache(maxsize=2)
def _few_ways(discount: float) -> np.ndarray:
    """``log_ways`` of up to ``FEW`` customers: a row per number of customers, a column per number of tables."""
    ways = np.full((FEW + 1, FEW + 1), -np.inf)
    ways[1, 1] = 0
    for n in range(1, FEW):
        t = np.arange(1, n + 1)
        ways[n + 1, 1 : n + 1] = np.log(n - discount * t) + ways[n, 1 : n + 1]
        ways[n + 1, 2 : n + 2] = np.logaddexp(ways[n + 1, 2 : n + 2], ways[n, 1 : n + 1])
    return ways[:, 1:]


def log_ways(n: int, upto: int, discount: float) -> np.ndarray:
    """Log weight of all seatings of ``n`` customers at 1, 2, ... ``upto`` tables, up to a constant of ``n``.

    A table of m customers weighs (1 - d)(2 - d)...(m - 1 - d).
    """
    out = np.full(upto, -np.inf)
    if n <= FEW:
        out[: min(n, upto)] = _few_ways(discount)[n, : min(n, upto)]
        return out
    shared = min(upto, n - 1)
    out[:shared] = _many_ways(np.array([n]), shared, discount)[0]
    if upto >= n:
        out[n - 1] = n * np.log(discount) - np.cumsum(np.log(discount * np.arange(1, n + 1)))[-1]
    return out


def _many_ways(n: np.ndarray, upto: int, discount: float) -> np.ndarray:
    """A row of ``log_ways`` for each of ``n``, all above ``upto``.

    The sum over seatings at t tables is n! / (d^t t!) times the coefficient of
    x^n in (1 - (1 - x)^d)^t. It is integrated along a parabola around the cut
    from 1, through the saddle point, where nothing cancels.
    """
    n, t = n[:, None], np.arange(1.0, upto + 1)
    low, high = np.full((len(n), upto), -60.0), np.full((len(n), upto), -1e-9)
    for _ in range(30):
        middle = (low + high) / 2
        y = np.exp(middle)
        above = n * y / -np.expm1(middle) > t * discount * y**discount / -np.expm1(discount * middle)
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    y = np.maximum(np.exp(low), 1 / n)
    power = y**discount
    bend = t * discount * power * ((1 - discount) * (1 - power) - discount * power) / (1 - power) ** 2 + n * (y / (1 - y)) ** 2
    step = 0.2 / np.sqrt(np.maximum(1, 2 * bend))
    turn = 1 + 1j * np.arange(NODES) * step[..., None]
    x = 1 - y[..., None] * turn**2
    height = t[:, None] * np.log(1 - power[..., None] * turn ** (2 * discount)) - n[..., None] * np.log(x)
    parts = (np.exp(height - height[..., :1].real) * y[..., None] * turn / x).real
    out = height[..., 0].real + np.log((parts.sum(axis=-1) - parts[..., 0] / 2) * step * 2 / np.pi)
    return out - np.cumsum(np.log(discount * t))


@lru_cache(maxsize=32)
def _ways_found(upto: int, discount: float) -> dict[int, np.ndarray]:
    return {}


def _ways_of(sizes: np.ndarray, upto: int, discount: float) -> np.ndarray:
    """A row of ``log_ways`` for each of ``sizes``. Those found are kept for later calls, as they recur."""
    found = _ways_found(upto, discount)
    if len(found) * upto > WAYS_KEPT:
        found.clear()
    new = np.array([n for n in sizes.tolist() if n not in found], np.int64)
    together = new > max(FEW, upto)
    found.update((n, log_ways(n, upto, discount)) for n in new[~together].tolist())
    for part in np.array_split(new[together], 1 + together.sum() * upto // (1 << 13)):
        found.update(zip(part.tolist(), _many_ways(part, upto, discount)))
    return np.stack([found[n] for n in sizes.tolist()])


def seat(customers: np.ndarray, tables: np.ndarray, served: np.ndarray, all_served: int, discounts: tuple[float, float], chance: np.ndarray) -> np.ndarray:
    """Sampled number of tables for each group of ``customers``, all of whom are seated anew.

    Without the group's own tables, its restaurant has ``tables``, its word is
    ``served`` at so many anywhere, and all words at ``all_served``. ``chance``
    is a random number from 0 to 1 for each group.
    """
    discount, parent_discount = discounts
    out, waiting, upto = np.ones(len(customers), np.int64), np.flatnonzero(customers > 1), 4
    while len(waiting):
        late = []
        for at in np.array_split(waiting, -(-len(waiting) * upto // (1 << 20))):
            more = np.arange(1, upto)
            opened = np.log(CONCENTRATION + discount * (tables[at, None] + more)) + np.log(served[at, None] + more - parent_discount)
            opened -= np.log(CONCENTRATION + all_served + more)
            sizes, size_at = np.unique(customers[at], return_inverse=True)
            weight = _ways_of(sizes, upto, discount)[size_at]
            weight[:, 1:] += np.cumsum(opened, axis=1)
            weight -= weight.max(axis=1, keepdims=True)
            done = (customers[at] <= upto) | (weight[:, -1] < -NEGLIGIBLE)
            sums = np.cumsum(np.exp(weight[done]), axis=1)
            out[at[done]] = 1 + (sums < chance[at[done], None] * sums[:, -1:]).sum(axis=1)
            late.append(at[~done])
        waiting, upto = np.concatenate(late), 4 * upto
    return out


def _sampled(groups: DataFrame, words: DataFrame, all_served: int, discounts: tuple[float, float], number: int) -> DataFrame:
    """``groups`` with new numbers of tables ``t``, given those of all others."""
    names = groups.columns

    def resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, t, sum_t, tables, served, chance = (batch.column(c).to_numpy() for c in ("n", "t", "sum_t", "tables", "served", "chance"))
            new = seat(n, tables - t, served - t, all_served, discounts, chance)
            sums = sum_t + new if number >= SETTLING else sum_t
            yield pa.RecordBatch.from_arrays([batch.column("context"), batch.column("word"), batch.column("n"), pa.array(new), pa.array(sums)], names=names)

    chance = F.shiftrightunsigned(F.xxhash64(F.lit(number), "context", "word"), 11) * F.lit(2.0**-53)
    # Each word has one row, so that a partition's words fit a hash table, which spares sorting the groups twice.
    here = words.select(F.col("word").alias("context"), "tables").hint("shuffle_hash")
    known = groups.join(words.select("word", "served").hint("shuffle_hash"), "word").join(here, "context").withColumn("chance", chance)
    return known.mapInArrow(resampled, groups.schema)


def _word_totals(groups: DataFrame, single: DataFrame) -> DataFrame:
    """Per word its count ``c``, the tables it is ``served`` at, and the ``guests`` and ``tables`` of the restaurant it names."""
    none = F.lit(0).cast("long")
    rows = groups.select("word", F.col("n").alias("c"), F.col("t").alias("served"), none.alias("guests"), none.alias("tables"))
    rows = rows.unionAll(groups.select("context", none, none, "n", "t")).unionAll(single.select("word", "ended", "ended", "begun", "begun"))
    totals = rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("c", "served", "guests", "tables")])
    return store(totals.filter("c > 0"), "lm-words")


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many counts are one and two."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _seated(counts: DataFrame, stored: list[DataFrame]) -> tuple[DataFrame, DataFrame, Seating]:
    """Sample the seating of ``counts`` (see ``train``).

    Returns ``_FACTS`` per word; ``n`` and ``sum_t``, the tables in all samples,
    per pair with a context; and what turns them into probabilities. ``stored``
    gets the tables that both are read from, for the caller to discard after use.
    """
    if "begun" not in counts.columns:
        counts = counts.withColumn("begun", F.lit(0).cast("long"))
    counts = store(counts.select("context", "word", "n", "begun"), "lm-counts")
    # A lone customer has a table of its own, whatever the others do.
    alone = store(counts.filter("context is not null and n = 1").select("context", "word", "n", F.lit(KEPT).cast("long").alias("sum_t")), "lm-alone")
    groups = counts.filter("context is not null and n > 1").select("context", "word", "n", F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("sum_t"))
    single = counts.filter("context is null").select("word", F.col("n").alias("ended"), "begun")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = single.unionAll(alone.select("word", one, none)).unionAll(alone.select("context", none, one))
    single = store(single.groupBy("word").agg(F.sum("ended").alias("ended"), F.sum("begun").alias("begun")), "lm-single")
    words = _word_totals(groups, single)
    once = single.agg(F.coalesce(F.sum("ended"), F.lit(0))).first()[0]
    served = words.agg(F.count_if(F.col("served") == 1), F.count_if(F.col("served") == 2)).first()
    discounts = _discount(once, groups.filter("n = 2").count()), _discount(*served)
    samples, served_in = None, []
    for number in range(PASSES):
        all_served = words.agg(F.coalesce(F.sum("served"), F.lit(0))).first()[0]
        seated = store(_sampled(groups, words, all_served, discounts, number), "lm-seating")
        discard(groups if number else counts)
        if number <= SETTLING:
            discard(words)
        groups = seated
        words = _word_totals(groups, single)
        if number >= SETTLING:
            all_served, distinct, tokens = words.agg(F.coalesce(F.sum("served"), F.lit(0)), F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
            seats = [F.col(c).alias(f"{c}{len(served_in)}") for c in ("served", "tables")]
            stored.append(words)
            samples = words.select("word", "c", "guests", *seats) if samples is None else samples.join(words.select("word", *seats), "word")
            served_in.append(all_served)
    discard(single)
    stored += [alone, groups]
    return samples.select("word", *_FACTS), alone.unionByName(groups.select(alone.columns)), Seating(*discounts, served_in, tokens, distinct)


def train(counts: DataFrame, stored: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame, list[float], int, int]:
    """Sample the seating of ``counts``: how often (``n``) each ``word`` follows each ``context``.

    Pairs that occur once may also come summed by words, in rows without a
    context: ``n`` of them end in the word and ``begun`` begin with it.

    Returns two tables. Per word: its count ``c``, its probability in the
    parent (``p0`` and so on, one per sample), the share that the parent has
    in what follows the word (``g0`` and so on), and ``once``, which is ``own``
    of pairs that begin with it and occur once. Per pair with a context:
    ``own``, what the restaurant itself adds to the probability. The
    probability of a word after another is ``own`` plus the mean of ``g`` times
    ``p``. Also returns ``p`` of an unknown word, the number of training tokens
    and of distinct ones. ``stored`` gets the tables that both are read from,
    for the caller to discard after use.
    """
    words, pairs, seating = _seated(counts, [] if stored is None else stored)
    guests = F.col("guests")
    chances = [seating.chance(i, F.col(f"served{i}")).alias(f"p{i}") for i in range(KEPT)]
    shares = [seating.share(F.col(f"tables{i}"), guests).alias(f"g{i}") for i in range(KEPT)]
    own = seating.own(F.col("n"), F.col("sum_t"), guests).alias("own")
    pairs = pairs.join(words.select(F.col("word").alias("context"), "guests"), "context").select("context", "word", own)
    words = words.select("word", "c", seating.own(F.lit(1), F.lit(KEPT), guests).alias("once"), *chances, *shares)
    return words, pairs, [seating.unknown(i) for i in range(KEPT)], seating.tokens, seating.distinct


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text, learned from those where ``held_out`` is false.

    Tokens are the text's words with A-Z as a-z, and one end. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (by word counts with half a
    count added) and ``score`` (by the model). Both know one "unknown" word
    for everything unseen. A null or empty text is a lone end; a null
    ``held_out`` counts as false; repeated rows are scored each. An empty
    table gives an empty one, and without training texts every word is unknown.
    """
    bound_batches(docs.sparkSession)
    blocks = _blocks(docs, held_out)
    buckets = max(1, blocks.count())
    pair_counts = store(_pair_counts(blocks, buckets), "lm-pairs")
    words_known, pairs_known, seating = _seated(_training_counts(blocks, pair_counts), stored := [])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(*batch.columns):
                keys = np.sort(np.frombuffer(words.as_py(), np.uint64))
                cuts = _cuts(keys, buckets)
                columns = [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, block.as_py()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([_pack_keys(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["bucket", "block", "keys"])

    @F.arrow_udf("long")
    def pair_key(context: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(_pair_keys(context.to_numpy(), word.to_numpy()).view(np.int64))

    pairs_known = pairs_known.select(pair_key("context", "word").alias("key"), "sum_t")
    of_pairs = store(_answers(pair_counts.select("bucket", "block", "keys"), pairs_known, ["sum_t"], buckets), "lm-own")
    questions = blocks.select("block", "words").mapInArrow(asked, "bucket int, block long, keys binary")
    of_words = store(_answers(questions, words_known.withColumnRenamed("word", "key"), _FACTS, buckets), "lm-facts")
    for table in stored:
        discard(table)
    answers = [t.select("block", "bucket", "answer", F.lit(i).alias("about")) for i, t in enumerate((pair_counts, of_pairs, of_words))]

    def scored(texts: pa.Table, found: pa.Table) -> pa.Table:
        (row,) = texts.to_pylist()
        of_token, pairs, words, lengths = _read(row)
        found = found.sort_by("bucket")
        counts, often, facts = (found.filter(pc.field("about") == i)["answer"] for i in range(3))
        seen, pair_at = np.unique(pairs, return_inverse=True)
        del pairs
        # Without an answer, a word has no count and all that follows it comes from the parent.
        of_word, places = np.empty((len(_FACTS), len(words)), np.int64), np.argsort(words.view(np.uint64))
        done = 0
        for part in facts:
            values = _unpack(part.as_py()).reshape(len(_FACTS), -1)
            of_word[:, places[done : done + values.shape[1]]] = values
            done += values.shape[1]
        count, guests, served, tables = of_word[0], of_word[1], of_word[2 : 2 + KEPT], of_word[2 + KEPT :]
        _, order = _keys_of(seen, words)
        context, word = np.divmod(seen, len(words))
        n = _unpack_all(counts) // 2
        sum_t = np.where(n == 1, KEPT, 0)
        sum_t[n > 1] = _unpack_all(often)
        own = np.empty(len(seen))
        own[order] = seating.own(n, sum_t, guests[context[order]])
        for i in range(KEPT):
            chance = np.where(count > 0, seating.chance(i, served[i]), seating.unknown(i))
            own += seating.share(tables[i], guests)[context] * chance[word] / KEPT
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + 0.5) / (seating.tokens + 0.5 * (seating.distinct + 1)))
        per_text = [np.add.reduceat(x, starts) for x in ((count > 0)[of_token].astype(np.int64), base[of_token], np.log10(own)[pair_at])]
        columns = [pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(lengths), pa.array(per_text[0])]
        columns += [pa.array(np.full(len(lengths), seating.tokens, np.int64)), pa.array(per_text[1]), pa.array(per_text[2])]
        return pa.Table.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = answers[0].unionAll(answers[1]).unionAll(answers[2])
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(scored, schema)
