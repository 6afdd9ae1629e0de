"""Conversations as templated text with a loss mask.

A message's content is a list of typed parts: text, image, audio, document.  A
visitor flattens them in order; everything but text becomes a numbered
placeholder, whose reference and number of tokens are recorded.  Each turn is

    <|im_start|>role
    content<|im_end|>

Control strings inside a text get a backslash after their ``<``, one more if
there are some already, so every text reads back exactly as it was.  Turns are
formatted one by one and joined only by their order, which keeps memory flat
however long a conversation is.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"

#: A part has ``kind`` (text, image, audio or document), ``text`` or a ``reference``,
#: and its size: width and height in pixels, seconds, or pages.
PARTS = "array<struct<kind:string,text:string,reference:string,width:int,height:int,amount:double>>"

_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))
_ATTACHMENT = pa.list_(pa.struct(
    [("kind", pa.string()), ("reference", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]))
SCHEMA = ("conv_id long, turn long, formatted string, loss array<struct<start:long,size:long>>, "
          "attachments array<struct<kind:string,reference:string,start:long,tokens:long>>")

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


#: Sizes beyond this are taken for faults.
_MOST_TOKENS = 1 << 62


def kind_of(part: dict) -> str:
    """text (also without a kind), image, audio or document; other for any other kind."""
    kind = part["kind"] or "text"
    return kind if kind in ("text", "image", "audio", "document") else "other"


def joined_texts(parts: list[dict]) -> Iterator[dict]:
    """``parts`` with neighbouring texts as one, since together they may hold a
    control string that neither holds alone."""
    for is_text, group in groupby(parts, lambda part: kind_of(part) == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(part["text"] or "" for part in group)}
        else:
            yield from group


class PartVisitor:
    """Flattens the parts of one message.  A subclass may change how many
    tokens an attachment takes, or add kinds."""

    patch_pixels, tokens_per_second, tokens_per_page = 28, 25, 1024

    def __init__(self, offset: int):
        self.text, self.size, self.offset = [], 0, offset
        self.spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{kind_of(part)}")(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        self.spans.append({"start": self.offset + self.size, "size": len(text)})
        self._add(text)

    def visit_image(self, part: dict) -> None:
        patches = [max(1, math.ceil((part[side] or 0) / self.patch_pixels)) for side in ("width", "height")]
        self._attach(part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, self._tokens(part, self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, self._tokens(part, self.tokens_per_page))

    def visit_other(self, part: dict) -> None:
        self._attach(part, 0)

    def _tokens(self, part: dict, each: int) -> int:
        amount = part["amount"] or 0
        return math.ceil(amount * each) if 0 <= amount * each < _MOST_TOKENS else 0

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "reference": part["reference"],
                                 "start": self.offset + self.size, "tokens": tokens})
        self._add(f"<|{kind_of(part)}_{len(self.attachments)}|>")

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.size += len(text)


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, list[dict], list[dict]]:
    """Formatted text, spans under the loss mask, attachments of one message."""
    head = f"{START}{escape_role(role or '')}\n"
    visitor = PartVisitor(len(head))
    for part in joined_texts([part for part in parts or [] if part]):
        visitor.visit(part)
    loss = visitor.spans if role == LEARNT_ROLE else []
    return head + "".join(visitor.text) + END, loss, visitor.attachments


def format_messages(messages: DataFrame) -> DataFrame:
    """One row per message (conv_id, turn, role, parts): conv_id, turn, the
    ``formatted`` text, and in it the spans under ``loss`` and the attachments
    by start, in characters.  A conversation is its rows' texts by turn.

    Only texts of the assistant are learnt.  Null roles, parts and texts are
    empty.  A part of an unknown kind becomes an attachment of no tokens, and so
    does one whose amount is negative or not a finite number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [format_turn(role, parts) for role, parts in
                     zip(batch["role"].to_pylist(), batch["parts"].to_pylist())]
            formatted, loss, attachments = zip(*turns) if turns else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(formatted, pa.string()),
                 pa.array(loss, _SPAN), pa.array(attachments, _ATTACHMENT)],
                ["conv_id", "turn", "formatted", "loss", "attachments"])

    given = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts")
    return given.mapInArrow(run, SCHEMA)


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages of one text part each, from columns conv_id, turn, role, text."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).alias("reference"),
                    F.lit(None).alias("width"), F.lit(None).alias("height"), F.lit(None).alias("amount"))
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message without attachments."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape_role(role), unescape(text)


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learnt, self.size = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        role, text = read_turn(formatted)
        self.turns += 1
        self.size += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        for span in spans:
            learnt = unescape(formatted[span["start"]:span["start"] + span["size"]])
            self.learnt += len(learnt)
            self.loss.update(learnt.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.learnt, self.loss.hexdigest(), self.size)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums of whole conversations, read back from ``format_messages``:
    conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (the texts under the mask) and
    formatted_chars.

    Rows stream through in order, so a huge conversation needs no more memory
    than a short one.  Equal turns are ordered by their text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*(batch[name].to_pylist() for name in ("conv_id", "formatted", "loss"))):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text, loss)
            yield batch_of(done)
        if current:
            yield batch_of([current.row()])

    ordered = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
