"""Repair of conversations, compared with a search through all edits. All messages are made up for the test."""

import hashlib
import heapq
import random

import pytest

from permitmap.llm import dialogues

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
WORDS = {"u": "user", "a": "assistant"}


def searched(rows):
    """Least cost, then least letters, over everything that can be done to ``(role, text)`` rows."""
    faults, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, at, out = heapq.heappop(queue)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(rows) and at in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, "\n".join(out)
        for new in set(FOLLOWS[at]) & set("ua"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, new, (*out, WORDS[new] + ":")))
        if i < len(rows):
            (role, text), extra = rows[i], faults[i] == "truncated"
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, at, out))
            if faults[i] in ("blank", "duplicate"):
                continue
            if role[:1] and role[:1] in FOLLOWS[at]:
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
            for new in set(FOLLOWS[at]) & set("ua"):
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, new, (*out, f"{WORDS[new]}:{text}")))


def invented(count, longest, seed):
    pick = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Well", "  ", "", "Why? ", "So\n", "Ça va…", "a.\x85"]
    return [[(pick.choices(roles, [6, 6, 2, 1, 1])[0], pick.choice(texts) if pick.random() < .4 else f"Line {pick.random()}.")
             for _ in range(pick.randint(1, longest))] for _ in range(count)]


@pytest.mark.parametrize("block", [3, 50_000])
def test_repairs_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(dialogues, "BLOCK", block)
    talks = invented(400, 9, 1) + invented(3, 200, 2)
    rows = [(i, turn, role, text) for i, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    random.Random(3).shuffle(rows)
    made = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in dialogues.audit_conversations(made).collect()}
    assert len(found) == len(talks)
    for i, talk in enumerate(talks):
        faults, cost, audit, text = searched(talk)
        initials = [role[:1] for role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert tuple(found[i]) == (i, 0, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_blocks_do_not_change_the_edits(monkeypatch):
    pick = random.Random(5)
    kinds = bytes(pick.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 10, dialogues.END]) for _ in range(5000)) + bytes([dialogues.END])
    whole = dialogues.audits(kinds)
    for block in (1, 2, 7, 1000):
        monkeypatch.setattr(dialogues, "BLOCK", block)
        assert dialogues.audits(kinds) == whole


def test_the_repaired_messages_are_returned(spark):
    rows = [("a", None, "assistant", "Hello."), ("a", 4, "user", "Hm"), ("a", 9, None, None), (None, 1, "user", "Alone?"), (None, 1, "user", "Alone?")]
    made = spark.createDataFrame([(*r, 1) for r in rows], "conv_id string, turn long, role string, text string, order int")
    found = dialogues.repair_conversations(made).collect()
    mine = [r for r in found if r["conv_id"] == "a"]
    assert [(r["turn"], r["fault"], r["edit"], r["repaired_role"], r["text"]) for r in mine] == [
        (None, None, "I", "user", ""), (None, None, "K", "assistant", "Hello."), (4, "truncated", "D", None, None), (9, "blank", "D", None, None)]
    assert sum(r["cost"] for r in mine) == 8
    assert "".join(r["edit"] for r in found if r["conv_id"] is None) == "KDI"
    gaps = {r["conv_id"]: r["gaps"] for r in dialogues.audit_conversations(made).collect()}
    assert gaps == {"a": 4, None: 0}
    assert dialogues.audit_conversations(made.limit(0)).count() == 0
