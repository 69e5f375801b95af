"""Secrets in texts: assigned passwords, access keys, long hex strings and random strings.

Fixed patterns find the first three. Random strings betray themselves by
token efficiency: a vocabulary learned from text spends a token on every two
or so of their characters, and on four or more of ordinary writing. Strings
that only look random (digests of known lengths, identifiers) are left out.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise.llm.pieces import SPLIT

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 6
# Runs end where their characters end, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Hex digests by length: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# Words and numbers joined by signs, such as user_id_2024 or build-12.
IDENTIFIER = re.compile(r"([A-Z]*[a-z]+|[A-Z]+|[0-9]+)([_/=+-]+([A-Z]*[a-z]+|[A-Z]+|[0-9]+))*[_/=+-]*")
CHARS_PER_TOKEN = 2.5
# A single word of one case, perhaps capitalised. Rare words take short tokens too, so it must do even worse.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD_CHARS_PER_TOKEN = 2.0
# Longer strings are tokenized in parts of so many characters.
PART_CHARS = 4_096

KINDS = ("assign", "access", "hex", "random")


def is_known(value: str) -> bool:
    """True for digests, UUIDs, identifiers, numbers and rows of signs."""
    if value.isdigit() or not any(c.isalnum() for c in value):
        return True
    digest = len(value) in DIGEST_LENGTHS and re.fullmatch("[0-9A-Fa-f]+", value)
    return bool(digest or UUID.fullmatch(value) or (IDENTIFIER.fullmatch(value) and not WORD.fullmatch(value)))


def looks_random(value: str, vocabulary: tiktoken.Encoding) -> bool:
    """True if tokens of ``value`` are as short as those of random characters."""
    tokens = sum(len(vocabulary.encode_ordinary(value[at : at + PART_CHARS])) for at in range(0, len(value), PART_CHARS))
    return len(value) < tokens * (WORD_CHARS_PER_TOKEN if WORD.fullmatch(value) else CHARS_PER_TOKEN)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then in the order of ``KINDS``.

    Matches of one kind don't overlap. Random strings are reported where no
    other kind has found something.
    """
    spans: list[tuple[str, int, int]] = []
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in taken]
    furthest = [0, *accumulate((end for _, end in taken), max)]  # end of the first n spans
    for m in CANDIDATE.finditer(text):
        free = furthest[bisect_left(starts, m.end())] <= m.start()
        if free and not is_known(m[0]) and looks_random(m[0], vocabulary):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ranks_file: str) -> Column:
    """Spans of the secrets in every text: an array of ``kind``, ``start``, ``end``.

    Places count code points, the end is exclusive. A null or empty text has
    an empty array.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_file)
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", vocabulary)] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return secrets(text)


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``, a ``long``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
