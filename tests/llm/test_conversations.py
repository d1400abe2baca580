"""Repair of conversations against a search that keeps every path as a string.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from weft.llm.conversations import ASSISTANT, START, SYSTEM, USER, cheapest_edits, ordered_turns, search_part
from weft.llm.queries import conversation_repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at int, edits string"  # the last two clash with names used inside
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


def with_insertions(best):
    best = dict(best)
    for _ in range(3):
        for state, (cost, audit) in list(best.items()):
            found = (cost + 2, audit + "I")
            best[NEXT[state]] = min(best.get(NEXT[state], found), found)
    return best


def cheapest(symbols):
    best = {START: (0, "")}
    for role, faulty, truncated in symbols:
        new = {}
        for state, (cost, audit) in with_insertions(best).items():
            options = [(state, cost + 3, audit + "D")]
            if not faulty:
                options.append((NEXT[state], cost + 2 + truncated, audit + "R"))
                if state in KEEP.get(role, {}):
                    options.append((KEEP[role][state], cost + truncated, audit + "K"))
            for to, *found in options:
                new[to] = min(new.get(to, tuple(found)), tuple(found))
        best = new
    return min(found for state, found in with_insertions(best).items() if state in (START, ASSISTANT))


def expected(rows):
    """The report of each conversation, worked out row by row."""
    conversations, reports = defaultdict(list), {}
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        numbers = {t[0] for t in turns} - {None}
        seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in turns:
            end = text.strip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            symbols.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = cheapest(symbols)
        state, lines, left = START, [], iter(turns)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)[1:]
            if edit != "D":
                state = KEEP[role[:1]][state] if edit == "K" else NEXT[state]
                lines.append(f"{role if edit == 'K' else ['', '', 'user', 'assistant'][state]}:{text}")
        reports[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(), illegal, cost, audit,
                         hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return reports


def made_turns(rng, conv, n):
    return [(conv, rng.choice([None, k, k, k, 2 * k]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice([None, "", " \n", "Yes.", "No", f"Text {k}.", f"Text {k}?", f"Text {k} ", "é" * 50 + str(k)])) for k in range(n)]


@pytest.fixture
def many_parts(spark):
    """Small tables keep all of their partitions, so that conversations span several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_reports_match_a_plain_search(spark, many_parts):
    rng = random.Random(3)
    rows = [row for conv in range(150) for row in made_turns(rng, conv, rng.randint(1, 12))]
    rows += made_turns(rng, 200, 3000)  # holds most of all rows
    rows += [(300, 1, "user", "The same again.")] * 500
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    known = spark.createDataFrame([(c,) for c in [*range(150), 200, 300, 999]], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in conversation_repair_report(turns, known).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected(rows) | {999: nothing}


def test_a_table_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair_report(none, none).count() == 0
    assert cheapest_edits(ordered_turns(none)).count() == 0


def test_parts_hand_out_shared_edits():
    turns = [("u", False, False), ("a", False, False)] * 2000
    best = min(search_part(turns, (START,)), key=lambda path: path["cost"])
    assert (best["cost"], best["edits"]) == (0, "K2K3" * 2000)
