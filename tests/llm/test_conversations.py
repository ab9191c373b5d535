"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from glidepath.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
STARTS = re.compile("s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string, fault string, conv string"


def cheapest(rows):
    """Faults, cost, edits and repaired turns of one conversation, by trying edits from the cheapest on."""
    seen, faults = set(), []
    for _, role, text in rows:
        signs = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not signs else "duplicate" if (role, text) in seen else "" if signs[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            return faults, cost, edits, out
        if (i, roles[-1:]) in done or not STARTS.fullmatch(roles):
            continue
        done.add((i, roles[-1:]))
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", i, roles + name[0], (*out, (name, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, roles, out))
            if faults[i] in ("", "truncated"):
                more = cost + (faults[i] == "truncated")
                for edit, name, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if name:
                        heapq.heappush(queue, (more + price, edits + edit, i + 1, roles + name[0], (*out, (name, text))))


@pytest.mark.parametrize("memory", [16 << 20, 10])
def test_cheapest_repairs(spark, monkeypatch, memory):
    monkeypatch.setattr(conversations, "MEMORY_BYTES", memory)
    rng, rows = random.Random(9), []
    for conv in range(400):
        for _ in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            rows.append((conv + 2**60, rng.choice([None, *range(8)]), role, rng.choice(["One.", "Two!", "Thrée? \n", "cut off", "", " \n", None]), "clash", "clash"))
    turns = spark.createDataFrame(rows, SCHEMA)
    by_id = {}
    for conv, turn, role, text, *_ in rows:
        by_id.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: r for r in conversations.assess_conversations(turns).collect()}
    repaired = {}
    for r in conversations.repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(found) == set(by_id)
    for conv, own in by_id.items():
        own.sort(key=lambda r: (r[0] is not None, *r[: 1 if r[0] is not None else 0], *r[1:]))
        faults, cost, edits, out = cheapest(own)
        numbers, r = {t for t, *_ in own if t is not None}, found[conv]
        assert (r["cost"], r["audit"]) == (cost, edits)
        assert repaired.get(conv, []) == list(out)
        assert r["repaired_sha256"] == sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [r[f] for f in conversations.FAULTS] == [faults.count(f) for f in conversations.FAULTS]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_one_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", "") for i in range(100)]
        r = conversations.assess_conversations(spark.createDataFrame(rows, SCHEMA)).first()
        assert (r["conv_id"], r["cost"], r["audit"]) == (None, 0, "K" * 100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert conversations.assess_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
