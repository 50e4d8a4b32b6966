"""Repairing the structure of conversations at the least cost.

A conversation is whole if its roles read system (optional), user, assistant, user, assistant, ...
Four edits lead there: keep a turn, give it another role, delete it, or insert an empty one. The
possible edits form a lattice of (turns read, last role written) whose cheapest way is found by an
auction: nodes carry prices, a path is extended along arcs whose cost equals the drop in price, and
where there is none it is contracted and the price of its end raised. The final prices are exact,
so an arc lies on a cheapest way just when it is tight, and following the tight arc with the least
letter gives the least of all cheapest edit scripts.

Only a few bytes of each turn are needed to decide, so every conversation is sent to its task
twice: first what is known about its turns, then their texts, which are edited as they pass. A task
never holds the texts of a whole conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.records import map_records

RELABEL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
"""Costs of the edits, and of leaving a truncated turn in place; keeping a turn is free."""

FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
COUNTS = ["gaps", *FAULTS.values(), "illegal", "cost"]

# What has been written so far: nothing, or a last turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)

_WHITE = " \t\n\x0b\f\r"


def _arcs(codes: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next node) out of a node, by the edit's letter.

    Node 4 * n + state has read n turns. A turn's code is ``x`` if it must go, else the initial of
    its role, as a capital if the turn is truncated.
    """
    row, state = divmod(node, 4)
    then = ASSISTANT if state == USER else USER
    code = codes[row] if row < len(codes) else ""
    if code:
        yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * row + then
    if code and code != "x":
        extra = UNFINISHED if code.isupper() else 0
        if code in "sS" and state == START:
            yield "K", extra, 4 * row + 4 + SYSTEM
        elif code in ("uU" if then == USER else "aA"):
            yield "K", extra, 4 * row + 4 + then
        yield "R", RELABEL + extra, 4 * row + 4 + then


def _prices(codes: str) -> list[int]:
    """For every node the cost of the cheapest way to the end, by path auctions from the last node back.

    No price ever exceeds cost plus price of the next node, on any arc. To start with, the nodes of
    a turn take the least price of the turn after it, so few raises are left however long the
    conversation. A path that reaches a node of final price makes those of all its own nodes final.
    """
    prices = [0] * (4 * len(codes) + 4)
    final = bytearray(len(prices))
    for state in COMPLETE:
        final[4 * len(codes) + state] = 1
    for origin in reversed(range(len(prices))):
        if origin % 4 == 3 and not final[origin]:
            prices[origin - 3 : origin + 1] = [min(prices[origin + 1 : origin + 5])] * 4
        path = [] if final[origin] else [origin]
        while path:
            node = path[-1]
            least, onward = min((cost + prices[to], to) for _, cost, to in _arcs(codes, node))
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            elif final[onward]:
                for settled in path:
                    final[settled] = 1
                path = []
            else:
                path.append(onward)
    return prices


def _least_script(codes: str) -> tuple[int, str]:
    prices = _prices(codes)
    node, script = START, []
    while node not in (4 * len(codes) + state for state in COMPLETE):
        edit, node = next((edit, to) for edit, cost, to in _arcs(codes, node) if prices[node] == cost + prices[to])
        script.append(edit)
    return prices[START], "".join(script)


_known_script = lru_cache(1 << 14)(_least_script)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters (K, R, D, I) of the cheapest edits; of equally cheap ones the ASCII-least."""
    return _known_script(codes) if len(codes) <= 64 else _least_script(codes)


@dataclass(slots=True)
class Edit:
    """One edit: the turn that it leaves (or deletes), its fault, and whether its role broke the order."""

    edit: str
    turn: int | None
    role: str
    text: str
    fault: str | None
    misplaced: bool


def _ordered(turns: DataFrame) -> DataFrame:
    """Each turn twice, first without and then with its text; a conversation's rows stand together."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    bare = F.rtrim("text", F.lit(_WHITE))
    fault = F.when(bare == "", "b").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t")
    rows = rows.withColumns(
        {
            "fault": fault,
            "opening": F.substring("text", 1, 32),
            "a": F.xxhash64("role", "text"),
            "b": F.xxhash64(F.lit(1), "role", "text"),
            "full": F.explode(F.array(F.lit(False), F.lit(True))),
        }
    ).withColumn("text", F.when(F.col("full"), F.col("text")))
    order = ["conv_id", "full", F.asc_nulls_first("turn"), "role", "opening", "a", "b"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "full", "turn", "role", "text", "fault", "a", "b")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[object, int, Iterator[Edit]]]:
    """(conversation, cost, its edits in order) of rows as `_ordered` deals them.

    The edits of a conversation must be used up before the next one is asked for.
    """
    row = next(rows, None)

    def edits(script: Iterator[str], faults: str) -> Iterator[Edit]:
        nonlocal row
        written, before = START, None

        def insertions() -> Iterator[Edit]:
            nonlocal written, letter
            while letter == "I":
                written = ASSISTANT if written == USER else USER
                yield Edit("I", None, "assistant" if written == ASSISTANT else "user", "", None, False)
                letter = next(script, None)

        letter = next(script, None)
        for fault in faults:
            yield from insertions()
            _, _, turn, role, text, _, _, _ = row
            misplaced = before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if letter == "R":
                role = "assistant" if written == USER else "user"
            if letter != "D":
                written = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield Edit(letter, turn, role, text, FAULTS.get(fault), misplaced)
            letter, row = next(script, None), next(rows, None)
        yield from insertions()

    while row is not None:
        conversation, seen, codes, faults = row[0], set(), [], []
        while not row[1]:
            _, _, _, role, _, fault, a, b = row
            if fault != "b" and (a, b) in seen:
                fault = "d"
            seen.add((a, b))
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes.append("x" if fault in ("b", "d") else initial.upper() if fault == "t" else initial)
            faults.append(fault or "-")
            row = next(rows)
        cost, script = cheapest_edits("".join(codes))
        del seen
        yield conversation, cost, edits(iter(script), "".join(faults))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``turns`` (conv_id, turn, role, text) whole.

    Returns a row for each edit: ``conv_id``, ``place`` (from 0), ``edit`` (K, R, D or I), ``turn``,
    ``role``, ``text`` and ``fault``. Without the deleted rows (D) these are the repaired
    conversations. Blank turns and repeats of an earlier role and text are always deleted.

    Turns are read by ``turn``, nulls first, then by role and text. Null roles and texts count as
    empty, turns without a conversation's id as one conversation, and other columns are left out.
    """

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, _, script in _edited(rows):
            for place, e in enumerate(script):
                yield conversation, place, e.edit, e.turn, e.role, e.text, e.fault

    schema = T.StructType([turns.schema["conv_id"], *_fields("place bigint, edit string, turn bigint, role string, text string, fault string")])
    return map_records(_ordered(turns), edits, schema)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what its repair costs; reads ``turns`` as `repair_turns` does.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and last turn), ``blank``,
    ``duplicate``, ``truncated`` (turns by their first fault), ``illegal`` (neighbouring roles in a
    wrong order), ``cost``, ``audit`` (letters of the edits) and ``repaired_sha256`` of the repaired
    turns as ``role:text`` lines. ``conversations`` names ids that are also reported without turns.
    """

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, cost, edits in _edited(rows):
            digest, audit, written, last = hashlib.sha256(), [], False, None
            found = dict.fromkeys(COUNTS, 0) | {"cost": cost}
            for e in edits:
                audit.append(e.edit)
                found["illegal"] += e.misplaced
                if e.fault:
                    found[e.fault] += 1
                if e.turn is not None and e.turn != last:
                    found["gaps"] += 0 if last is None else e.turn - last - 1
                    last = e.turn
                if e.edit != "D":
                    digest.update(("\n" if written else "").encode() + f"{e.role}:{e.text}".encode())
                    written = True
            yield conversation, *found.values(), "".join(audit), digest.hexdigest()

    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    schema = T.StructType([turns.schema["conv_id"], *_fields(f"{columns}, audit string, repaired_sha256 string")])
    found = map_records(_ordered(turns), reports, schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in nothing.items()])


def _fields(ddl: str) -> list[T.StructField]:
    return T.StructType.fromDDL(ddl).fields
