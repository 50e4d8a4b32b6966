"""Repairing conversations: cheapest edits against all edit scripts, and the turns that result."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tillwise.llm.turn_repair import cheapest_edits, repair_reports, repair_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHOLE = re.compile(r"(s?(ua)+)?")


def every_script(codes: str):
    """(cost, letters) of all ways to edit ``codes`` into a whole conversation, up to two insertions in a row."""
    inserted = [list(itertools.product("ua", repeat=n)) for n in range(3)]
    gaps = [roles for group in inserted for roles in group]
    options = []
    for code in codes:
        ways = [(3, "D", "")]
        if code != "x":
            late = int(code.isupper())
            ways += [(late, "K", code.lower()), (2 + late, "R", "u"), (2 + late, "R", "a")]
        options.append(ways)
    for between in itertools.product(gaps, repeat=len(codes) + 1):
        for edits in itertools.product(*options):
            roles = letters = ""
            for roles_here, edit in itertools.zip_longest(between, edits, fillvalue=(0, "", "")):
                roles += "".join(roles_here) + edit[2]
                letters += "I" * len(roles_here) + edit[1]
            if WHOLE.fullmatch(roles):
                yield sum(edit[0] for edit in edits) + 2 * letters.count("I"), letters


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_cheapest_and_least(length):
    every = ["".join(codes) for codes in itertools.product("suaoUAx", repeat=length)]
    for codes in every if length < 3 else random.Random(5).sample(every, 60):
        assert cheapest_edits(codes) == min(every_script(codes)), codes


def test_a_long_conversation_is_solved_in_proportion_to_its_length():
    cost, script = cheapest_edits("s" + "uuaxAua" * 6000)
    # u I(a) u a D... : a turn is inserted or deleted for each repeated role
    assert len(script) >= 42001 and cost > 0


def test_repair(spark):
    # Conversations made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, None, "user", "Hello."), (2, 3, "assistant", "Yes"), (2, 3, "assistant", "Yes"), (2, 7, "assistant", " \t\n"),
        (3, 1, "assistant", None), (3, 2, None, None),
        (4, 5, "user", "One. Two "), (4, 9, "user", "Three!"),
        (None, 0, "user", "x."), (None, 1, "assistant", "y." * 50_000),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as fault", "'z' as full").repartition(5)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,), (None,)], "conv_id bigint")
    found = {row.conv_id: row for row in repair_reports(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == 6
    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Why?\nassistant:Because."))
    assert found[2][1:] == (3, 1, 1, 1, 2, 7, "KKDD", sha("user:Hello.\nassistant:Yes"))
    assert found[3][1:] == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert found[4][1:] == (3, 0, 0, 1, 1, 3, "KR", sha("user:One. Two \nassistant:Three!"))
    assert found[5][1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[None][1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:x.\nassistant:" + "y." * 50_000))

    edits = repair_turns(turns).orderBy("conv_id", "place").collect()
    assert [(e.edit, e.turn, e.role, e.fault) for e in edits if e.conv_id == 2] == [
        ("K", None, "user", None), ("K", 3, "assistant", "truncated"), ("D", 3, "assistant", "duplicate"), ("D", 7, "assistant", "blank"),
    ]


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_turns(turns).count() == 0
    assert repair_reports(turns, turns).count() == 0
