"""Formatted chat turns read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.chat_format import PART, TOKENS_PER_UNIT, TurnWriter, conversation_texts, format_turns, read_turns, unescape

# Pieces of control strings, made up to meet every escape.
PIECES = st.lists(st.sampled_from(["\\", "<", ">", "/turn>", "turn ", "<turn user>", "</turn>", "<image>", "\n", "é", "a"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_turns_are_read_back(turns):
    formatted, learned = "", []
    for role, text in turns:
        writer = TurnWriter(role, TOKENS_PER_UNIT)
        writer.learned = True
        writer.visit({"kind": "text", "text": text})
        piece = writer.finished()
        formatted += piece
        learned.append("".join(unescape(piece[start:stop]) for start, stop in writer.spans))
    assert [(role, "".join(text for _, text in parts)) for role, parts in read_turns(formatted)] == turns
    assert learned == [text for _, text in turns]


def test_typed_parts(spark):
    part = lambda kind, text=None, reference=None, size=None: (kind, text, reference, size)
    rows = [
        (1, 0, "user", [part("text", "Look: "), part("image", None, "a.png", 64), part("audio", None, "b.wav", 3), part("text", "?")]),
        (1, 1, "assistant", [part("text", "Yes <image>"), part("document", None, None, None), None, part("other", "!")]),
        (1, 2, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn int, role string, parts array<{PART}>").selectExpr("*", "0 as formatted")
    first, second, third = sorted(format_turns(turns).collect(), key=lambda row: row.turn)
    assert first.formatted == "<turn user>Look: <image><audio>?</turn>\n"
    assert [tuple(found) for found in first.attachments] == [("image", "a.png", 17, 64), ("audio", "b.wav", 24, 75)]
    assert first.expanded_tokens == 139 and first.learned == []
    assert second.formatted == "<turn assistant>Yes \\<image><document>!</turn>\n"
    assert [second.formatted[span.start : span.stop] for span in second.learned] == ["Yes \\<image>", "!"]
    assert third.formatted == "<turn ></turn>\n"
    assert list(read_turns(second.formatted)) == [("assistant", [("text", "Yes <image>"), ("document", ""), ("text", "!")])]


def test_conversations_read_back(spark):
    # Conversations made up for this test.
    long_text = "</turn>\\ ü" * 30_000
    rows = [
        (2, 1, "assistant", long_text), (2, None, "system", None), (2, 0, "user", "Hi"), (2, 2, "user", ""), (2, 3, "assistant", "end"),
        (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 0, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    found = {row.conv_id: row for row in conversation_texts(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == 3
    assert found[2][1:5] == (5, sha(f"system\n\nuser\nHi\nassistant\n{long_text}\nuser\n\nassistant\nend\n"), len(long_text) + 3, sha(long_text + "end"))
    assert found[3][1:5] == (2, sha("assistant\n\n" * 2), 0, sha(""))
    assert found[None].n_turns == 1
    assert conversation_texts(turns.limit(0)).count() == 0
