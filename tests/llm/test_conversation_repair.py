"""Conversation repair against a search over all edits, on small made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from weblog_analytics.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, position string, conv string"


def cheapest(rows):
    """Tries every edit of every row, with up to two made-up turns before each and at the end."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    inserts = [list(itertools.product("ua", repeat=n)) for n in (0, 1, 2)]
    made_up = [i for group in inserts for i in group]

    def extend(i, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        for added in made_up:
            spent, edits, roles = cost + 3 * len(added), audit + "I" * len(added), out + [(repair.SPEAKERS[r], "") for r in added]
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in roles)):
                    best = min(best or (spent, edits, roles), (spent, edits, roles))
                continue
            role, text = rows[i]
            extend(i + 1, spent + 4, edits + "D", roles)
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                extend(i + 1, spent + more, edits + "K", [*roles, (role, text)])
                for other in ("user", "assistant"):
                    extend(i + 1, spent + 3 + more, edits + "R", [*roles, (other, text)])

    extend(0, 0, "", [])
    initials = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best)


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations of up to four turns with every fault, nulls, equal turns, and odd roles."""
    rng = random.Random(11)
    made = {}
    for conv in range(120):
        rows = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]),
                 rng.choice(["Yes.", "No!", "cut", "  ", None, "", "Why?  "])) for _ in range(rng.randint(1, 4))]
        made[conv] = rows
    made[None] = [(0, "user", "Hm."), (1, "assistant", "Ü.")]
    return made


def ordered(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(conv, t, r, x, "clash", "clash") for conv, turns in conversations.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    reports = {r.conv_id: r for r in repair.repair_report(table).collect()}
    mended = {}
    for r in sorted(repair.repaired_conversations(table).collect(), key=lambda r: r.position):
        mended.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(reports) == set(conversations)
    for conv, turns in conversations.items():
        turns, got = ordered(turns), reports[conv]
        *faults, cost, audit, out = cheapest([row[1:] for row in turns])
        assert [got.blank, got.duplicate, got.truncated, got.illegal, got.cost, got.audit] == [*faults, cost, audit], turns
        assert mended.get(conv, []) == out
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        numbers = {t for t, *_ in turns if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_very_long_conversation_goes_to_disk(spark, monkeypatch):
    """A made-up conversation of 20,000 turns, in which every hundredth turn of the user is missing."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(20000) if i % 200 or not i]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = repair.repair_report(table).first()
    assert (got.gaps, got.illegal, got.cost, got.audit.count("I")) == (99, 99, 297, 99)
    conversation = repair.Conversation("1", _texts=repair.tempfile.SpooledTemporaryFile(100),
                                       _pointers=repair.tempfile.SpooledTemporaryFile(100))
    for _, turn, role, text in rows:
        conversation.add(turn, role, text, False)
    conversation.close()
    assert conversation.audit == got.audit and len(list(conversation.repaired())) == 20000


def test_dropped_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hm.", True), (2, 0, "user", "Hm.", None)],
                                  "conv_id long, turn long, role string, text string, gone boolean")
    reports = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table, dropped="gone").collect()}
    assert reports[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert reports[2][5:7] == (3, "KI")
    assert repair.repair_report(table.limit(0)).count() == repair.repaired_conversations(table.limit(0)).count() == 0
