"""Mends conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A sound conversation is empty, or a user turn and an assistant turn in turn,
ending with the assistant, after at most one system turn. Turns are kept,
given to the other speaker, deleted, or made up without text, at the least total
cost. Conversations are streamed: rows are dealt by conversation and sorted by
turn, and what a task holds of a conversation is the cheapest way to each of
four grammar states. The turns themselves and one pointer per turn and state
go to a buffer that moves to the task's disk when a conversation is very long.

Rows with equal ``turn`` follow each other by role and text, rows without one
come first. A null role or text counts as one space. Conversations without rows
can't be seen; one whose rows all have ``dropped`` set is reported as empty. Rows
with a null ``conv_id`` are one conversation. More columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What an edit costs; a truncated turn that stays adds to its edit.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EDITS = "DIKR"  # delete, insert, keep, rerole: in the order in which ties are settled
SPEAKERS = {"u": "user", "a": "assistant"}

# Grammar states by the last role: none yet, system, user, assistant; and the speaker whose turn is next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = "uuau"
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_LAWFUL = {"su", "ua", "au"}
_SPOOLED_BYTES = 32 << 20
_ROWS_OUT = 2000


def _inserted(state: int) -> Iterator[tuple[int, int]]:
    """States after none, one or two made-up turns; more never pay."""
    for count in range(3):
        yield count, state
        state = _AFTER[state, NEXT_SPEAKER[state]]


@lru_cache(maxsize=1 << 16)
def _step(ways: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[int, tuple, bytes]:
    """Takes one turn: the cheapest ways on, less their common cost, with a pointer for each state.

    ``ways`` holds (cost, order) by state. The order ranks the edits so far as
    texts; each ends with the edit of a turn, so none begins another and what
    follows can't change their order.
    """
    found: dict[int, tuple] = {}
    for before, way in enumerate(ways):
        if way is None:
            continue
        for inserts, state in _inserted(before):
            spent = way[0] + INSERT * inserts
            options = [("D", state, DELETE)]
            if not must_go:
                stays = TRUNCATED * truncated
                options += [("K", _AFTER.get((state, initial)), stays), ("R", _AFTER[state, NEXT_SPEAKER[state]], REROLE + stays)]
            for edit, after, price in options:
                option = (spent + price, way[1], "I" * inserts + edit, before, inserts)
                if after is not None and (after not in found or option < found[after]):
                    found[after] = option
    least = min(option[0] for option in found.values())
    order = {after: i for i, after in enumerate(sorted(found, key=lambda after: found[after][1:3]))}
    pointers = bytes(
        found[s][3] | found[s][4] << 2 | EDITS.index(found[s][2][-1]) << 4 if s in found else 0 for s in range(4))
    return least, tuple((found[s][0] - least, order[s]) if s in found else None for s in range(4)), pointers


@dataclass
class Conversation:
    """One conversation as it streams by: counts, the cheapest ways so far, and its turns for the repair."""

    conv_id: str | None
    turns: int = 0
    distinct_turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    _initial: str | None = None
    _ways: tuple = ((0, 0), None, None, None)
    _texts: tempfile.SpooledTemporaryFile = field(default_factory=lambda: tempfile.SpooledTemporaryFile(_SPOOLED_BYTES))
    _pointers: tempfile.SpooledTemporaryFile = field(default_factory=lambda: tempfile.SpooledTemporaryFile(_SPOOLED_BYTES))

    @property
    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        said = text.rstrip(" \t\n\v\f\r")
        blank, cut = not said, said[-1:] not in (".", "!", "?")
        repeated, cut = repeated and not blank, cut and not blank and not repeated
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + repeated, self.truncated + cut
        initial = role[:1]
        self.illegal += self._initial is not None and self._initial + initial not in _LAWFUL
        self._initial = initial
        spent, self._ways, pointers = _step(self._ways, initial, blank or repeated, cut)
        self.cost += spent
        self.turns += 1
        self._pointers.write(pointers)
        pickle.dump((role, text), self._texts)

    def close(self) -> None:
        """Settles the edits: ends the cheapest way and follows its pointers back."""
        ends = [(cost + INSERT * inserts, order, inserts, before) for before, way in enumerate(self._ways) if way
                for cost, order in [way] for inserts, state in _inserted(before) if state in (START, ASSISTANT)]
        spent, _, inserts, state = min(ends)
        self.cost += spent
        edits = ["I" * inserts]
        for at in range(self.turns, 0, -4096):
            start = max(at - 4096, 0)
            self._pointers.seek(4 * start)
            pointers = self._pointers.read(4 * (at - start))
            for row in range(at - start - 1, -1, -1):
                pointer = pointers[4 * row + state]
                edits.append("I" * (pointer >> 2 & 3) + EDITS[pointer >> 4])
                state = pointer & 3
        self.audit = "".join(reversed(edits))
        self._pointers.close()

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(role, text, edit) of every turn of the mended conversation."""
        self._texts.seek(0)
        state = START
        for edit in self.audit:
            role, text = ("", "") if edit == "I" else pickle.load(self._texts)
            if edit == "D":
                continue
            if edit != "K":
                role = SPEAKERS[NEXT_SPEAKER[state]]
            state = _AFTER[state, role[0]]
            yield role, text, edit
        self._texts.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Whole conversations from sorted batches that may end anywhere within one."""
    current = None
    for batch in batches:
        columns = (batch[c].tolist() for c in ("conv", "has_turn", "at", "role", "text", "repeated", "dropped"))
        for conv, has_turn, at, role, text, repeated, dropped in zip(*columns):
            if current is None or conv != current.conv_id:
                if current is not None:
                    current.close()
                    yield current
                current = Conversation(conv)
            if not dropped:
                current.add(at if has_turn else None, role, text, repeated)
    if current is not None:
        current.close()
        yield current


def _streamed(turns: DataFrame, dropped: str | None) -> DataFrame:
    """Turns dealt by conversation and sorted, each knowing whether its role and text came before."""
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("at"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"), (F.coalesce(F.col(dropped), F.lit(False)) if dropped else F.lit(False)).alias("dropped"),
    ).repartition("conv")
    same = Window.partitionBy("conv", "role", "text").orderBy("dropped", "has_turn", "at")
    return rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv", "has_turn", "at", "role", "text", "repeated")


def repaired_conversations(turns: DataFrame, dropped: str | None = None) -> DataFrame:
    """The mended turns: ``conv_id``, ``position`` from 1, ``role``, ``text`` and the ``edit`` that each went through.

    Rows where the boolean column ``dropped`` is true are left out beforehand.
    """

    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["conv", "position", "role", "text", "edit"], []
        for conversation in _conversations(batches):
            for position, turn in enumerate(conversation.repaired(), 1):
                rows.append((conversation.conv_id, position, *turn))
                if len(rows) == _ROWS_OUT:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    mended = _streamed(turns, dropped).mapInPandas(mend, "conv string, position long, role string, text string, edit string")
    return mended.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "position", "role", "text", "edit")


def repair_report(turns: DataFrame, dropped: str | None = None) -> DataFrame:
    """Per conversation the faults found, the cost and initials of the edits, and the hash of the mended ``role:text`` lines."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["conv", *counts, "audit", "repaired_sha256"], []
        for conversation in _conversations(batches):
            digest = hashlib.sha256()
            for i, (role, text, _) in enumerate(conversation.repaired()):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            rows.append((conversation.conv_id, *(getattr(conversation, c) for c in counts), conversation.audit, digest.hexdigest()))
            if len(rows) == _ROWS_OUT:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    schema = f"conv string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    reported = _streamed(turns, dropped).mapInPandas(report, schema)
    return reported.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *counts, "audit", "repaired_sha256")
