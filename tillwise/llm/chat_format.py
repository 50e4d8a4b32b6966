"""Chat turns as training text, with attachments as placeholders and a mask of what is learned.

A turn's content is a list of typed parts. A visitor writes them one after another: text as it is,
images, audio and documents as placeholders, whose references and sizes in tokens are recorded in
the same order. Control strings that occur inside texts are escaped, so that the formatted text can
always be read back exactly:

    <turn user>What is this?<image></turn>
    <turn assistant>A tag looks like \\<image>.</turn>
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.records import map_records

PART = "struct<kind: string, text: string, reference: string, size: bigint>"

TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 750}
"""Tokens that an attachment expands to, for each patch of an image, second of audio or page of a document."""

LEARNED_ROLE = "assistant"

_CONTROL = r"<(?=turn |/turn>|image>|audio>|document>)"
_ESCAPED_IN_TEXT = re.compile(rf"\\|{_CONTROL}")
_ESCAPED_IN_ROLE = re.compile(r"[\\>]")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_MARK = re.compile(r"\\.|<turn ((?:\\.|[^\\>])*)>|<(/turn|image|audio|document)>", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


class TurnWriter:
    """Visits the parts of a turn in order and collects its text, learned spans and attachments."""

    def __init__(self, role: str, tokens_per_unit: Mapping[str, int]):
        self.tokens_per_unit = tokens_per_unit
        self.learned = role == LEARNED_ROLE
        self.pieces = [f"<turn {_ESCAPED_IN_ROLE.sub(r'\\\g<0>', role)}>"]
        self.length = len(self.pieces[0])
        self.spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def visit(self, part: Mapping) -> None:
        visit = {"image": self.visit_image, "audio": self.visit_audio, "document": self.visit_document}
        visit.get(part["kind"], self.visit_text)(part)

    def visit_text(self, part: Mapping) -> None:
        start = self.length
        self._write(_ESCAPED_IN_TEXT.sub(r"\\\g<0>", part["text"] or ""))
        if self.learned and self.length > start:
            self.spans.append((start, self.length))

    def visit_image(self, part: Mapping) -> None:
        self._attach("image", part)

    def visit_audio(self, part: Mapping) -> None:
        self._attach("audio", part)

    def visit_document(self, part: Mapping) -> None:
        self._attach("document", part)

    def _attach(self, kind: str, part: Mapping) -> None:
        tokens = max(part["size"] or 0, 0) * self.tokens_per_unit[kind]
        self.attachments.append((kind, part["reference"], self.length, tokens))
        self._write(f"<{kind}>")

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def finished(self) -> str:
        return "".join([*self.pieces, "</turn>\n"])


def text_part(text: str) -> Column:
    """The column ``text`` as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("size")).cast(PART))


def format_turns(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """Each row of ``turns`` (conv_id, turn, role, parts) as formatted text.

    ``parts`` is an array of PART: the ``text`` of text parts, else the ``reference`` and the
    ``size`` in patches, seconds or pages. Returns ``conv_id``, ``turn``, ``formatted``, ``learned``
    (spans of the assistant's text), ``attachments`` (each with the place of its placeholder and its
    tokens) and ``expanded_tokens``, their sum. Places count the code points of ``formatted``.

    A conversation's formatted turns, joined in order, are its training text. Null roles, texts and
    lists count as empty, null parts are passed over, parts of unknown kind are read as text,
    missing or negative sizes as 0. Repeated rows are formatted one by one.
    """

    def formatted(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turn, role, parts in rows:
            writer = TurnWriter(role or "", tokens_per_unit)
            for part in parts or []:
                if part is not None:
                    writer.visit(part)
            attachments = [dict(zip(("kind", "reference", "place", "tokens"), found, strict=True)) for found in writer.attachments]
            spans = [{"start": start, "stop": stop} for start, stop in writer.spans]
            yield conversation, turn, writer.finished(), spans, attachments, sum(found["tokens"] for found in attachments)

    added = """formatted string, learned array<struct<start: bigint, stop: bigint>>,
        attachments array<struct<kind: string, reference: string, place: bigint, tokens: bigint>>, expanded_tokens bigint"""
    schema = T.StructType([turns.schema["conv_id"], turns.schema["turn"], *T.StructType.fromDDL(added).fields])
    return map_records(turns.select("conv_id", "turn", "role", F.col("parts").cast(f"array<{PART}>")), formatted, schema)


def read_turns(formatted: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """The (role, parts) of formatted text, of one turn or several; a part is its kind and text."""
    role, parts, start = "", [], 0
    for mark in _MARK.finditer(formatted):
        if mark[0][0] == "\\":
            continue
        if mark[1] is not None:
            role, parts = unescape(mark[1]), []
        else:
            if mark.start() > start:
                parts.append(("text", unescape(formatted[start : mark.start()])))
            if mark[2] == "/turn":
                yield role, parts
            else:
                parts.append((mark[2], ""))
        start = mark.end()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from the result of `format_turns`, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each ended by a newline),
    ``loss_chars`` and ``loss_sha256`` (code points and digest of the learned text, unescaped) and
    ``formatted_chars``. Turns are read by ``turn``, nulls first, and one at a time: a task never
    holds a whole conversation. Turns without a conversation's id count as one conversation.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, started = None, False
        for conversation, text, learned in rows:
            if not started or conversation != current:
                if started:
                    yield current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                current, started = conversation, True
                turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for role, parts in read_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{''.join(part for _, part in parts)}\n".encode())
            for span in learned:
                learned_text = unescape(text[span["start"] : span["stop"]])
                loss_chars += len(learned_text)
                loss.update(learned_text.encode())
            chars += len(text)
        if started:
            yield current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    added = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    schema = T.StructType([formatted.schema["conv_id"], *T.StructType.fromDDL(added).fields])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "formatted")
    return map_records(ordered.select("conv_id", "formatted", "learned"), digests, schema)


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text (conv_id, turn, role, text) and digest what can be read back."""
    return conversation_digests(format_turns(turns.withColumn("parts", text_part("text"))))
