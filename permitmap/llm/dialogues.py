"""Repair of conversations whose turns are missing, empty, repeated or cut off.

A repaired conversation is empty or is an optional system message followed by pairs of
user and assistant messages. The cheapest edits that reach this form are found by
dynamic programming over the roles: keep a message (0), give it another role (2), delete
it (3) or insert an empty one (2); a truncated message that stays costs 1 more. Blank and
repeated messages must go. Among equally cheap edits those whose letters come first in
the alphabet are taken (Delete, Insert, Keep, Rerole).

Each task first reads what matters of its messages, a byte for each, decides all edits,
and only then lets the texts stream past, so even a very long conversation is never held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LETTERS = b"DIKR"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
# What a message is for the edits: its role (system, user, assistant, other), plus 4 if it is truncated, plus 8 if it must go.
TRUNCATED, GONE, END = 4, 8, 16
FAULTS = ["blank", "duplicate", "truncated"]
SPACES = " \t\n\x0b\x0c\r"
# Initials of neighbouring roles that may follow each other.
LEGAL = {"su", "ua", "au"}
# Where a repaired conversation stands: 0 empty, 1 after the system message, 2 after a user's, 3 after an assistant's.
NEXT = [{0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2}]
ROLES = {2: "user", 3: "assistant"}
# Messages whose edits are ranked together, and messages per task.
BLOCK = 50_000
MESSAGES_PER_TASK = 1_000_000


@cache
def step(kind: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple]:
    """What the rest costs from each standing before a message, given the costs behind it
    (both less their minimum), and which edits are cheapest there.

    An edit is ``(messages it uses up, standing behind it)``, listed by letter, or None.
    """
    if kind == END:
        return (0, 4, 2, 0), tuple((None, (0, to) if to else None, None, None) for to in (0, 2, 3, 0))
    role, extra = kind & 3, bool(kind & TRUNCATED)
    found = []
    for at in range(4):
        ways = {0: (3 + after[at], 1, at)}
        if not kind & GONE:
            if role in NEXT[at]:
                ways[2] = (extra + after[NEXT[at][role]], 1, NEXT[at][role])
            to = max(NEXT[at].values())
            ways[3] = (2 + extra + after[to], 1, to)
        found.append(ways)
    least = [min(ways.values())[0] for ways in found]
    paired = [0, 0, min(least[2], 2 + least[3]), min(least[3], 2 + least[2])]
    for at, ways in enumerate(found):
        to = max(NEXT[at].values())
        ways[1] = (2 + paired[to], 0, to)
    total = [min(ways.values())[0] for ways in found]
    edits = tuple(tuple(ways[i][1:] if i in ways and ways[i][0] == total[at] else None for i in range(4))
                  for at, ways in enumerate(found))
    return tuple(c - min(total) for c in total), edits


def cheapest(kinds: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every message the number of its picture, and the pictures: by standing and
    letter, how far (in nodes, four for each message) the cheapest edits lead, else 0."""
    numbers: dict[tuple, int] = {}
    out, after = np.empty(len(kinds), np.int32), (0, 0, 0, 0)
    for i in range(len(kinds) - 1, -1, -1):
        after, edits = step(kinds[i], after)
        out[i] = numbers.setdefault(edits, len(numbers))
    pictures = np.zeros((len(numbers), 4, 4), np.int64)
    for edits, n in numbers.items():
        for at, ways in enumerate(edits):
            for letter, way in enumerate(ways):
                if way:
                    pictures[n, at, letter] = 4 * way[0] + way[1] - at
    return out, pictures


def least_paths(far: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The alphabetically least way from each start through the cheapest edits.

    ``far[node, letter]`` is how far an edit leads (0: not a cheapest one). Nodes are
    ranked by the first 1, 2, 4, ... letters of their least audit: a rank of twice the
    length is that of the node paired with that of the node its pointer leads to, and the
    pointer then leads twice as far. Returns ``(start, letter, node behind)`` per edit, in
    order.
    """
    ends, targets = ~far.any(axis=1), np.arange(len(far))[:, None] + far
    first = np.where(far != 0, np.arange(4), 4).argmin(axis=1)
    rank, pointer = np.where(ends, 0, first + 1), targets[np.arange(len(far)), first]
    pointer[ends] = np.flatnonzero(ends)
    pointers = [pointer]
    while not ends[pointer].all():
        rank = np.unique(rank * len(far) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    chosen = np.where(far != 0, np.arange(4) * len(far) + rank[targets], np.iinfo(np.int64).max).argmin(axis=1)
    who = np.flatnonzero(~ends[starts])
    at, place = starts[who], np.zeros(len(who), np.int64)
    for k, hop in enumerate(pointers):
        on = ~ends[hop[at]]
        who, at, place = np.append(who, who[on]), np.append(at, hop[at[on]]), np.append(place, place[on] + (1 << k))
    order = np.lexsort((place, who))
    who, at = who[order], at[order]
    return who, chosen[at], targets[at, chosen[at]]


def audits(kinds: bytes) -> tuple[bytes, bytes]:
    """All edits of some conversations, each closed by ``END``, as letters, and where the
    repaired conversation stands behind each edit. A line feed ends a conversation.

    Blocks of messages are decided one after the other; each starts where the way through
    the one before has left it.
    """
    picture, pictures = cheapest(kinds)
    ends = np.frombuffer(kinds, np.uint8) == END
    letters, standing, inside = [], [], 0
    for begin in range(0, len(kinds), BLOCK):
        rows = picture[begin:begin + BLOCK]
        closes = np.flatnonzero(ends[begin:begin + BLOCK])
        far = np.concatenate([pictures[rows].reshape(-1, 4), np.zeros((4, 4), np.int64)])
        starts = np.append(inside, 4 * (closes + 1))[:len(closes) + (not ends[begin + len(rows) - 1])]
        who, letter, behind = least_paths(far, starts)
        last = np.searchsorted(who, np.arange(len(closes)), "right")
        letters.append(np.insert(np.frombuffer(LETTERS, np.uint8)[letter], last, 10).tobytes())
        standing.append(np.insert((behind & 3).astype(np.uint8), last, 0).tobytes())
        inside = int(behind[-1] & 3) if len(starts) > len(closes) else 0
    return b"".join(letters), b"".join(standing)


def message_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """The conversations' kinds of messages, each closed by ``END``.

    A message is a duplicate if its digest occurred earlier in its conversation.
    """
    last, seen = None, set()
    for batch in batches:
        out = bytearray()
        for key, kind, digest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "digest")), strict=True):
            if (key,) != last:
                if last:
                    out.append(END)
                last, seen = (key,), set()
            out.append(kind & ~TRUNCATED | GONE if digest in seen else kind)
            seen.add(digest)
        yield bytes(out)
    if last:
        yield bytes([END])


def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """``(conv_id, turn, role, fault, edit, cost, repaired_role, text)`` per edit, in order.

    The batches hold every message twice: first all without texts, then all with them.
    """
    kinds, rest = bytearray(), None

    def narrow() -> Iterator[pa.RecordBatch]:
        nonlocal rest
        for batch in batches:
            n = pc.sum(pc.invert(batch.column("whole"))).as_py() or 0
            yield batch.slice(0, n)
            if n < batch.num_rows:
                rest = batch.slice(n)
                return

    for some in message_kinds(narrow()):
        kinds += some
    if rest is None:
        return
    letters, standing = audits(bytes(kinds))
    i, j, last = 0, 0, None
    for batch in chain([rest], batches):
        out = []
        for key, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if last and (key,) != last:
                i, j = _inserted(out, last[0], letters, standing, i), j + 1
                i += 1
            last = (key,)
            i = _inserted(out, key, letters, standing, i)
            kind, edit = kinds[j], chr(letters[i])
            fault = ("duplicate" if text.strip(SPACES) else "blank") if kind & GONE else "truncated" if kind & TRUNCATED else None
            new = {"D": None, "K": role}.get(edit, ROLES.get(standing[i]))
            out.append((key, turn, role, fault, edit, COSTS[edit] + (fault == "truncated" and edit != "D"), new, None if edit == "D" else text))
            i, j = i + 1, j + 1
        yield out
    out = []
    _inserted(out, last[0], letters, standing, i)
    yield out


def _inserted(out: list[tuple], key: object, letters: bytes, standing: bytes, i: int) -> int:
    """Adds the messages inserted at ``i``; returns where the next other edit is."""
    while letters[i] == 73:
        out.append((key, None, None, None, "I", 2, ROLES[standing[i]], ""))
        i += 1
    return i


def summaries(found: Iterator[list[tuple]]) -> Iterator[tuple]:
    """One row per conversation from its edits, see :func:`audit_conversations`."""
    rows = (row for some in found for row in some)
    for key, own in groupby(rows, itemgetter(0)):
        faults, turns, illegal, cost = dict.fromkeys(FAULTS, 0), [None, None, 0], 0, 0
        audit, text, before, fresh = bytearray(), hashlib.sha256(), None, True
        for _, turn, role, fault, edit, price, new, said in own:
            audit += edit.encode()
            cost += price
            if edit != "D":
                text.update(f"{'' if fresh else chr(10)}{new}:{said}".encode())
                fresh = False
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        yield key, gaps, *(faults[f] for f in FAULTS), illegal, cost, audit.decode(), text.hexdigest()


def in_turn(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` as the tasks read them: whole conversations
    in order of their turns, each message first by its kind only, then with its text."""
    said = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    initial = F.substring("role", 1, 1)
    marks = F.rtrim("text", F.lit(SPACES))
    kind = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.when(marks == "", GONE).when(F.substring(marks, -1, 1).isin(".", "!", "?"), 0).otherwise(TRUNCATED))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256), 1, 32))
    both = said.withColumns({"kind": kind, "digest": digest}).withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
    tasks = max(int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")), messages.count() // MESSAGES_PER_TASK)
    return (both.withColumns({c: F.when(F.col("whole"), F.col(c)) for c in ("turn", "text")} | {"order": F.col("turn")})
            .repartition(tasks, "conv_id").sortWithinPartitions("whole", "conv_id", "order", "role", "digest"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``messages(conv_id, turn, role, text)``.

    One row per edit, in order within a conversation: ``conv_id, turn, role, fault, edit,
    cost, repaired_role, text``. The repaired conversation is the rows with a
    ``repaired_role``. Messages are taken by turn, null turns first, ties by role and a
    hash of the content. Null roles and texts count as empty, so such messages get a role
    or go; messages without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    key = dict(messages.dtypes)["conv_id"]
    names = ["conv_id", "turn", "role", "fault", "edit", "cost", "repaired_role", "text"]
    return _per_task(messages, edits, names, f"conv_id {key}, turn bigint, role string, fault string, edit string, cost bigint, repaired_role string, text string")


def audit_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation that sums up :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` messages by their first fault, ``illegal`` neighbours
    whose roles may not follow each other; then the ``cost`` of the repair, its edits'
    letters (``audit``) and the SHA-256 of the repaired ``role:text`` lines.
    """
    key = dict(messages.dtypes)["conv_id"]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows = summaries(edits(batches))
        return iter(lambda: list(islice(rows, 1000)), [])

    return _per_task(messages, summed, names, f"conv_id {key}, {', '.join(f'{n} bigint' for n in names[1:7])}, audit string, repaired_sha256 string")


def _per_task(messages: DataFrame, work: Callable, names: list[str], schema: str) -> DataFrame:
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in work(batches):
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.types, strict=True)], names)

    return in_turn(messages).mapInArrow(run, schema)
