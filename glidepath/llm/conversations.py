"""Find faults in conversations and repair their structure with the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant turns in pairs. Turns
are dealt by conversation, sorted from last to first, and streamed: four costs, one for each role that
may come before the rest, are all that is carried from turn to turn and from batch to batch. Each
turn also leaves one byte, the best edit for each of the four, beside its text; once a conversation
has been seen, these bytes lead from its first turn to its last. They stay in memory for usual
conversations and go to a temporary file of the task for giant ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from struct import Struct
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = range(4)
EDITS = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
FAULTS = ("blank", "duplicate", "truncated")
# What came before: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 4, 2, 0)
MEMORY_BYTES = 16 << 20
BATCH_ROWS = 5000
_TRAILER = Struct("<QQB")


class Turn(NamedTuple):
    edit: int
    role: str
    text: str


@lru_cache(maxsize=None)
def _step(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int, int]:
    """From the costs after a turn: those before it less their least, that least, and the best edits.

    Of edits that cost the same, the one whose letter comes first is taken. Two bits hold each.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + after[state]}
        if fault not in ("blank", "duplicate"):
            found[REROLE] = COSTS[REROLE] + extra + after[NEXT[state]]
            if (kept := _kept(state, initial)) is not None:
                found[KEEP] = COSTS[KEEP] + extra + after[kept]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(2):  # at most a user and an assistant turn are put in at one place
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    pointers = 0
    for state, found in enumerate(options):
        found[INSERT] = COSTS[INSERT] + costs[NEXT[state]]
        pointers |= min(edit for edit, cost in found.items() if cost == costs[state]) << 2 * state
    least = min(costs)
    return tuple(c - least for c in costs), least, pointers


def _kept(state: int, initial: str) -> int | None:
    """Where a turn leads that stays as it is, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


class Conversation:
    """Takes the turns of one conversation from last to first, then gives the repaired ones in order."""

    def __init__(self):
        self.costs, self.least = AT_END, 0
        self.counts = dict.fromkeys(FAULTS, 0)
        self.turns: tuple[int, int, int] | None = None  # lowest, highest, number of different ones
        self.illegal, self.following = 0, None
        self.store = SpooledTemporaryFile(max_size=MEMORY_BYTES)

    def add(self, turn: str | None, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        self.costs, more, pointers = _step(self.costs, initial, fault)
        self.least += more
        if fault:
            self.counts[fault] += 1
        if turn is not None:
            number, (low, high, several) = int(turn), self.turns or (None, int(turn), 0)
            self.turns = (number, high, several + (number != low))
        if self.following is not None and initial + self.following not in ("su", "ua", "au"):
            self.illegal += 1
        self.following = initial
        one, two = role.encode(), text.encode()
        self.store.write(one + two + _TRAILER.pack(len(one), len(two), pointers))

    @property
    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0

    @property
    def cost(self) -> int:
        return self.least + self.costs[START]

    def repaired(self) -> Iterator[Turn]:
        """Every edit from the first turn to the last; a deleted turn keeps its own role and text."""
        state, place = START, self.store.tell()
        while place:
            self.store.seek(place - _TRAILER.size)
            one, two, pointers = _TRAILER.unpack(self.store.read(_TRAILER.size))
            place -= _TRAILER.size + one + two
            self.store.seek(place)
            role, text = self.store.read(one).decode(), self.store.read(two).decode()
            while (edit := pointers >> 2 * state & 3) == INSERT:
                state = NEXT[state]
                yield Turn(INSERT, NAMES[state], "")
            if edit == KEEP:
                state = _kept(state, role[:1])
            elif edit == REROLE:
                state = NEXT[state]
                role = NAMES[state]
            yield Turn(edit, role, text)
        while AT_END[state]:
            state = NEXT[state]
            yield Turn(INSERT, NAMES[state], "")


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Conversation]]:
    """Each conversation with all its turns, which may be spread over several batches."""
    rows = chain.from_iterable(zip(*(batch[c] for c in ("conv", "turn", "role", "text", "fault"))) for batch in batches)
    for conv, turns in groupby(rows, itemgetter(0)):
        conversation = Conversation()
        with conversation.store:
            for _, *turn in turns:
                conversation.add(*turn)
            yield conv, conversation


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``fault``: blank, duplicate, truncated or empty.

    The first of these that holds counts: no sign in the text, the same role and text earlier in the
    conversation, a last sign that ends no sentence. A null role or text counts as one space.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    signs = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(signs == "", "blank").when(F.col("seen"), "duplicate").when(~F.substring(signs, -1, 1).isin(*".!?"), "truncated")
    # The rows are dealt by conversation once; the window and the sort that follow keep to that.
    return rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", F.coalesce(fault, F.lit(""))).drop("seen")


def _streamed(turns: DataFrame) -> DataFrame:
    # Of equal turns the first is no duplicate.
    order = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc(F.col("fault") == "duplicate")]
    rows = with_faults(turns).sortWithinPartitions("conv_id", *order)
    return rows.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"), "role", "text", "fault")


def assess_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with a digest of what it gives.

    ``gaps`` counts the turn numbers missing between the lowest and the highest, ``illegal`` the turns
    whose role may not follow the one before. ``audit`` has a letter per edit (keep, rerole, delete,
    insert); of repairs that cost the same it is the first by letters. ``repaired_sha256`` is over the
    repaired turns as ``role:text`` lines. Turns come in the order of ``turn`` (null first), equal
    numbers by role and text; repeated rows are turns of their own. Without rows there is no result.
    Other columns are left out.
    """
    counts = ("gaps", *FAULTS, "illegal", "cost")

    def run(batches):
        rows = []
        for conv, found in _conversations(batches):
            audit, digest, written = [], sha256(), False
            for edit, role, text in found.repaired():
                audit.append(EDITS[edit])
                if edit != DELETE:
                    digest.update(f"{'\n' if written else ''}{role}:{text}".encode())
                    written = True
            rows.append((conv, found.gaps, *(found.counts[f] for f in FAULTS), found.illegal, found.cost, "".join(audit), digest.hexdigest()))
            if len(rows) == BATCH_ROWS:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["conv", *counts, "audit", "repaired_sha256"]
    schema = f"conv string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    own = F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return _streamed(turns).mapInPandas(run, schema).select(own, *names[1:])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position from 0, role, text, and the edit that gave them.

    Faults, order and odd rows are treated as in ``assess_conversations``; deleted turns are absent.
    """

    def run(batches):
        rows = []
        for conv, found in _conversations(batches):
            left = (turn for turn in found.repaired() if turn.edit != DELETE)
            for position, (edit, role, text) in enumerate(left):
                rows.append((conv, position, role, text, EDITS[edit]))
                if len(rows) == BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["conv", "position", "role", "text", "edit"]
    own = F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return _streamed(turns).mapInPandas(run, "conv string, position long, role string, text string, edit string").select(own, *names[1:])
