"""Conversations as training texts.

A turn holds typed parts: text, images, audio and documents. A visitor walks
over them in order, writes texts out and leaves a placeholder for everything
else, with a reference to the attachment and the number of tokens that the
placeholder stands for. Turns are marked by control strings:

    <|im_start|>role<|im_sep|>content<|im_end|>

Control strings inside texts are escaped by a backslash, so that nobody can
forge a turn, and ``read_turns`` gets every text back unchanged. Spans mark
what a model is trained on: the texts of assistants, without any marks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwise.llm.common import bound_batches

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")
# Every control string begins with "<|". In texts, one more backslash keeps the two apart.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

# A conversation's text is cut between turns once it has so many characters.
PIECE_CHARS = 4_000_000

PART = "type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ATTACHMENTS = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))
FORMATTED = "piece int, formatted string, loss array<struct<start:int,end:int>>, attachments array<struct<type:string,ref:string,at:int,tokens:long>>"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


@dataclass(frozen=True)
class Template:
    """Who is trained on, and how many tokens attachments take in a model's input."""

    trained: tuple[str, ...] = ("assistant",)
    image_patch: int = 28  # pixels along each side of the patch that becomes a token
    audio_tokens: float = 25.0  # per second
    page_tokens: int = 1024


@dataclass
class Formatter:
    """Visits the parts of turns and appends them to one text."""

    template: Template
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)  # of neighbouring parts, not yet written

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.chars += len(text)

    def turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        self.write(f"{START}{escape(role or '')}{SEPARATOR}")
        trained = role in self.template.trained
        for part in parts or ():
            if part is None:
                continue
            visit = getattr(self, f"visit_{part['type']}", self.visit_document)
            if visit != self.visit_text:
                self.flush(trained)
            visit(part)
        self.flush(trained)
        self.write(END)

    def flush(self, trained: bool) -> None:
        """Write the texts gathered so far. Escaped together, they can't form a control string between them."""
        text, start = escape("".join(self.texts)), self.chars
        self.texts.clear()
        self.write(text)
        if trained and text:
            self.loss.append({"start": start, "end": self.chars})

    def attach(self, kind: str, part: dict, tokens: float) -> None:
        self.attachments.append({"type": kind, "ref": part["ref"], "at": self.chars, "tokens": max(1, ceil(tokens))})
        self.write(f"<|{kind}|>")

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = [ceil((part[side] or 0) / self.template.image_patch) for side in ("width", "height")]
        self.attach("image", part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, (part["seconds"] or 0) * self.template.audio_tokens)

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.template.page_tokens)


def text_part(text: Column) -> Column:
    """Content that is one text: an array with a single part."""
    values = {"type": F.lit("text"), "text": text}
    fields = (f.split(":") for f in PART.split(","))
    return F.array(F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields]))


def format_conversations(turns: DataFrame, template: Template = Template(), id_column: str = "conv_id") -> DataFrame:
    """The training text of every conversation.

    ``turns`` holds the conversation's id, ``turn``, ``role`` and ``parts``, an
    array of structs as ``PART`` lists them. Result: the id and

    * ``piece``, ``formatted``: the text. Only conversations of more than
      ``PIECE_CHARS`` characters have pieces after the first (0), each of whole
      turns. They follow each other in one partition.
    * ``loss``: ``start`` and ``end`` (exclusive) of the texts to train on.
    * ``attachments``: ``type``, ``ref``, the place (``at``) of the placeholder
      and the ``tokens`` that it expands to, in order.

    Turns without a number come first, and turns that share one are ordered by
    role and content; repeated rows are repeated turns. A null role or text is
    empty, parts of unknown type count as documents, null parts are skipped.
    Other columns are ignored, and an empty table gives an empty one.
    """
    bound_batches(turns.sparkSession)
    chosen = turns.select(id_column, "turn", "role", "parts")
    in_order = chosen.repartition(id_column).sortWithinPartitions(id_column, "turn", "role", "parts")
    kept = StructType([chosen.schema[id_column], *StructType.fromDDL(FORMATTED)])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        size, current, number, text = 0, None, 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for conversation, role, parts in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                if text is None or conversation != current or text.chars >= PIECE_CHARS:
                    if text is not None:
                        done.append((current, number, text))
                        size += text.chars
                    number = number + 1 if text is not None and conversation == current else 0
                    current, text = conversation, Formatter(template)
                    if size >= PIECE_CHARS:
                        yield _batch(done, id_type, id_column)
                        done, size = [], 0
                text.turn(role, parts.as_py())
        if text is not None:
            yield _batch([*done, (current, number, text)], id_type, id_column)

    return in_order.mapInArrow(formatted, kept)


def _batch(done: list[tuple], id_type: pa.DataType, id_column: str) -> pa.RecordBatch:
    ids, numbers, texts = zip(*done)
    columns = {
        id_column: pa.array(ids, id_type), "piece": pa.array(numbers, pa.int32()), "formatted": pa.array(["".join(t.pieces) for t in texts], pa.string()),
        "loss": pa.array([t.loss for t in texts], _SPANS), "attachments": pa.array([t.attachments for t in texts], _ATTACHMENTS),
    }
    return pa.RecordBatch.from_pydict(columns)


def read_turns(formatted: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Role and parts of every turn in a formatted text.

    A part is its type and its text, which is empty for attachments.
    Neighbouring texts come back as one.
    """
    for turn in TURN.finditer(formatted):
        pieces = PLACEHOLDER.split(turn[2])  # texts and, between them, types of attachments
        parts = [("text", unescape(p)) if i % 2 == 0 else (p, "") for i, p in enumerate(pieces) if p]
        yield unescape(turn[1]), parts


def trained_texts(formatted: str, loss: list[dict]) -> list[str]:
    """The texts that a model is trained on, unescaped."""
    return [unescape(formatted[span["start"] : span["end"]]) for span in loss]
