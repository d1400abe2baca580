"""Repair of damaged conversations by the cheapest edits.

A conversation should be an optional system turn and then pairs of a user and an assistant
turn.  A Viterbi search over the role expected next finds the cheapest edits.  Each role
state has one surviving path in a tree of backpointers that counts its branches; edits that
all survivors share are handed out and forgotten, so a long conversation needs little memory.
Survivors of equal cost are compared by all of their edits: the order of their texts is
carried along, as two paths that differ once never change places.

A very long conversation spans several parts of the sorted table.  Each part is searched for
every state it may begin in, and the same search then chooses among the results of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.line_dedup import BLANKS
from weft.session import staged

# States: before the first turn, after a system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may be inserted
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
SLACK = 5  # a path without a user turn that costs this much more than another never wins

CLOSING = 2**63 - 1  # comes after all turns
PATHS = "array<struct<begin: int, end: int, cost: bigint, place: int, edits: string>>"


class Node:
    """A step of a path; ``branches`` are the steps after it that still lead somewhere."""

    __slots__ = ("before", "edits", "branches")

    def __init__(self, before: Node | None, edits):
        self.before, self.edits, self.branches = before, edits, []
        if before is not None:
            before.branches.append(self)


class Survivors:
    """The cheapest path to each state: its cost, place in the order of edits, and last step."""

    def __init__(self, state: int):
        self.root = Node(None, None)
        self.costs, self.places, self.ends = {state: 0}, {state: 0}, {state: self.root}

    def advance(self, choice: dict[int, tuple]) -> Iterator:
        """Go on to the states of ``choice``: cost, place, state before and edits for each.

        Yields the edits that all survivors have in common by now.
        """
        old = self.ends
        self.ends = {state: Node(old[before], edits) for state, (_, _, before, edits) in choice.items()}
        for node in old.values():
            while node.before is not None and not node.branches:  # nobody came this way
                node.before.branches.remove(node)
                node = node.before
        self.costs = {state: c[0] for state, c in choice.items()}
        ordered = sorted(choice, key=lambda state: choice[state][1])
        self.places = {state: k for k, state in enumerate(ordered)}
        while len(self.root.branches) == 1:
            self.root = self.root.branches[0]
            self.root.before = None
            yield self.root.edits

    def rest(self, state: int) -> list:
        """The edits of the path to ``state`` that have not been handed out."""
        node, edits = self.ends[state], []
        while node is not self.root:
            edits.append(node.edits)
            node = node.before
        return edits[::-1]


def _options(state: int, role: str, faulty: bool, truncated: bool) -> list[tuple[int, int, str]]:
    """New state, cost and edits for one turn, insertions before it included.

    An edit is written as its initial and the state after it.
    """
    found, cost, inserted = [], 0, ""
    for _ in range(3):
        found.append((state, cost + DELETE, f"{inserted}D{state}"))
        if not faulty:
            new = NEXT[state]
            found.append((new, cost + REROLE + TRUNCATED * truncated, f"{inserted}R{new}"))
            new = AFTER.get(role, {}).get(state)
            if new is not None:
                found.append((new, cost + TRUNCATED * truncated, f"{inserted}K{new}"))
        state, cost = NEXT[state], cost + INSERT
        inserted += f"I{state}"
    return found


OPTIONS = {(state, role, faulty, truncated): _options(state, role, faulty, truncated)
           for state in range(4) for role in ("s", "u", "a", "") for faulty in (False, True) for truncated in (False, True)}


def _cheapest(survivors: Survivors, turn: tuple[str, bool, bool]) -> dict[int, tuple]:
    best: dict[int, tuple] = {}
    for state, cost in survivors.costs.items():
        for new, more, edits in OPTIONS[(state, *turn)]:
            found = (cost + more, (survivors.places[state], edits), state, edits)
            if new not in best or found < best[new]:
                best[new] = found
    talking = min((best[s][0] for s in (USER, ASSISTANT) if s in best), default=None)
    return {s: c for s, c in best.items() if s in (USER, ASSISTANT) or talking is None or c[0] <= talking + SLACK}


def search_part(turns: list[tuple[str, bool, bool]] | Iterator, begins: tuple[int, ...]) -> list[dict]:
    """The cheapest edits of consecutive turns from each state of ``begins`` to each state."""
    runs = [(begin, Survivors(begin), []) for begin in begins]
    for turn in turns:
        for _, survivors, edits in runs:
            edits.extend(survivors.advance(_cheapest(survivors, turn)))
    return [
        {"begin": begin, "end": end, "cost": cost, "place": survivors.places[end], "edits": "".join(edits + survivors.rest(end))}
        for begin, survivors, edits in runs for end, cost in survivors.costs.items()]


def _final(survivors: Survivors) -> tuple[int, int, str]:
    """State, cost and last insertions of the cheapest path that ends a conversation."""
    closing = {START: "", ASSISTANT: "", USER: f"I{ASSISTANT}", SYSTEM: f"I{USER}I{ASSISTANT}"}
    cost, _, state = min((cost + INSERT * len(closing[s]) // 2, survivors.places[s], s) for s, cost in survivors.costs.items())
    return state, cost, closing[state]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search results of each conversation in a part of the table, rows in order."""
    part = conversation = first = None
    turns: list[tuple] = []
    opening = True  # the first conversation of a part may have begun in the one before

    def result() -> dict:
        begins = (START, SYSTEM, USER, ASSISTANT) if opening else (START,)
        return {"conv_id": conversation, "part": part, "first_at": first, "paths": search_part(turns, begins)}

    schema = None
    for batch in batches:
        schema = pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("part", pa.int64()), ("first_at", pa.int64()),
            ("paths", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                          ("place", pa.int32()), ("edits", pa.string())])))])
        done = []
        for own, conv, at, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and (own, conv) != (part, conversation):
                done.append(result())
                turns, opening = [], own != part
            if not turns:
                part, conversation, first = own, conv, at
            turns.append(tuple(turn))
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if turns:
        yield pa.RecordBatch.from_pylist([result()], schema=schema)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One path through all parts of each conversation: the edits of every part, and a last
    row at ``CLOSING`` with the turns to add and the cost of all edits."""
    conversation, survivors, schema = None, None, None

    def close() -> dict:
        state, cost, added = _final(survivors)
        done.extend({"conv_id": conversation, "first_at": at, "edits": edits, "cost": None} for at, edits in survivors.rest(state))
        return {"conv_id": conversation, "first_at": CLOSING, "edits": added, "cost": cost}

    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("first_at", pa.int64()),
                            ("edits", pa.string()), ("cost", pa.int64())])
        done: list[dict] = []
        for row in batch.to_pylist():
            if survivors is None or row["conv_id"] != conversation:
                if survivors is not None:
                    done.append(close())
                conversation, survivors = row["conv_id"], Survivors(START)
            best: dict[int, tuple] = {}
            for path in row["paths"]:
                if path["begin"] in survivors.costs:
                    found = (survivors.costs[path["begin"]] + path["cost"], (survivors.places[path["begin"]], path["place"]),
                             path["begin"], (row["first_at"], path["edits"]))
                    if path["end"] not in best or found < best[path["end"]]:
                        best[path["end"]] = found
            done += [{"conv_id": conversation, "first_at": at, "edits": edits, "cost": None} for at, edits in survivors.advance(best)]
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if survivors is not None:
        done = []
        done.append(close())
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their place ``at`` in the sorted table, their faults and role initial.

    Turns follow each other by ``turn`` (NULL first), then role and text; texts that begin
    with the same 100 characters have a fixed order of their own.  A turn has one
    ``fault``: blank (no text but white space), duplicate (role and text came before in the
    conversation) or truncated (no ``. ! ?`` at the end).  NULL roles and texts count as
    one space.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    own = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("source"))
    # the range bounds hold only the beginning of a text; the last column deals out rows that repeat
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text"), "source"]
    rows = staged(
        own.repartitionByRange(*order).sortWithinPartitions(*order).drop("source")
        .withColumn("at", F.monotonically_increasing_id()), "turns")
    trimmed = F.rtrim("text", F.lit(BLANKS))
    seen = rows.where(trimmed != "").groupBy(
        "conv_id", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), F.reverse("text"), "role").alias("h2")
    ).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    return rows.join(seen, "at", "left").withColumn("fault", (
        F.when(trimmed == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )).withColumn("initial", F.left("role", F.lit(1))).drop("new")


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """``conv_id, at, edits, cost``: the edits of each of the :func:`ordered_turns`.

    Keeping a turn is free, another role costs 2, deleting it 3 and adding a turn 2; a
    truncated turn that stays adds 1, blank and duplicate ones have to go.  ``edits`` holds the
    turns to add before this one and then what happens to it: initials of keep, rerole,
    delete and insert, each with the state after it (1 system, 2 user, 3 assistant).  Of equally
    cheap ways the one whose initials come first in ASCII order is taken.  One more row for
    each conversation, at ``CLOSING``, has the turns to add at its end and the cost of all.
    """
    part = F.shiftright("at", 33)  # the task that sorted the turn
    symbols = turns.select(
        part.alias("part"), "conv_id", "at", "initial", F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("faulty"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
    symbols = symbols.withColumn("initial", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(""))
    kind = turns.schema["conv_id"].dataType.simpleString()
    parts = symbols.repartition("part").sortWithinPartitions("part", "at").mapInArrow(
        _parts, f"conv_id {kind}, part bigint, first_at bigint, paths {PATHS}")
    found = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _joined, f"conv_id {kind}, first_at bigint, edits string, cost bigint")
    each = F.regexp_extract_all("edits", F.lit("(?:I[23])*[KRD][0-3]|(?:I[23])+"), F.lit(0))
    return found.select("conv_id", "first_at", "cost", F.posexplode_outer(each).alias("k", "edits")).select(
        "conv_id", (F.col("first_at") + F.coalesce("k", F.lit(0))).alias("at"), F.coalesce("edits", F.lit("")).alias("edits"), "cost")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, at, step, edit, role, text``: the turns after the edits, in order of ``at, step``.

    Deleted turns are still there, with ``edit`` D; added ones have an empty text.
    """
    steps = edits.select("conv_id", "at", F.posexplode(F.regexp_extract_all("edits", F.lit("[IKRD][0-3]"), F.lit(0))).alias("step", "e"))
    given = F.when(F.right("e", F.lit(1)) == str(USER), "user").otherwise("assistant")
    edit = F.left("e", F.lit(1))
    return steps.join(turns.select("at", "role", "text"), "at", "left").select(
        "conv_id", "at", "step", edit.alias("edit"), F.when(edit.isin("I", "R"), given).otherwise(F.col("role")).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
