"""Removal of long passages that an earlier document already has.

A byte goes if some string of 50 bytes that covers it also starts in a document with a
smaller id. Equal strings are brought together by anchors: of the 20-byte grams in a
string, the one with the smallest hash. Three passes over the documents, each dealt out
in ranges of ids, find the anchors that several documents have, compare the bytes around
them, and cut out what earlier documents hold. What passes tell each other is one entry
per range of documents, however often a passage occurs in it.

Hashes bring equal strings together, but only equal bytes count as equal: should two
different strings have the same hash, they stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, slices, stored, with_ranges

LENGTH = 50
GRAM = 20
# Strings that can share an anchor, and the bytes around an anchor that they cover.
SPAN = LENGTH - GRAM + 1
CONTEXT = LENGTH + SPAN - 1
# Bytes of text that one task reads in a pass.
RANGE_BYTES = 16_000_000
# Stands for a missing id.
NO_ID = -1 << 63
FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes along the last axis."""
    power, piece, done, out = 1, data.astype(np.uint64) + np.uint64(1), 0, None
    while length:
        if length & 1:
            if out is None:
                out = piece
            else:
                n = data.shape[-1] - done - power + 1
                out = out[..., :n] * np.uint64(pow(FACTOR, power, 1 << 64)) + piece[..., done:done + n]
            done += power
        length >>= 1
        if length:
            piece = piece[..., :-power] * np.uint64(pow(FACTOR, power, 1 << 64)) + piece[..., power:]
            power *= 2
    return mixed(out)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


class Texts:
    """The bytes of some texts in a row, and their anchors."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        self.ends = np.cumsum(pc.binary_length(texts).to_numpy())
        self.data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        self.place, self.anchor = np.empty(0, int), np.empty(0, np.uint64)
        if len(self.data) < LENGTH:
            return
        grams = np.maximum(rolling(self.data, GRAM), np.uint64(1))
        least = sliding(grams, SPAN, np.minimum)
        starts = np.arange(len(least))
        inside = np.zeros(len(self.data) + 1, np.int8)
        sizes = np.diff(self.ends, prepend=0)
        long = sizes >= LENGTH
        inside[(self.ends - sizes)[long]] += 1
        inside[self.ends[long] - LENGTH + 1] -= 1
        least[np.cumsum(inside)[starts] == 0] = 0
        around = np.concatenate([np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)])
        self.place = np.flatnonzero(sliding(around, SPAN, np.maximum) == grams)
        self.anchor = grams[self.place] >> np.uint64(24)
        self.row = np.searchsorted(self.ends, self.place, "right")

    def keep(self, wanted: np.ndarray) -> None:
        """Forget anchors that are not among ``wanted`` (ascending)."""
        if len(wanted):
            at = np.minimum(np.searchsorted(wanted, self.anchor), len(wanted) - 1)
            chosen = wanted[at] == self.anchor
        else:
            chosen = np.zeros(len(self.anchor), bool)
        self.place, self.anchor, self.row = self.place[chosen], self.anchor[chosen], self.row[chosen] if len(chosen) else np.empty(0, int)

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes around each anchor, the strings among them that lie within the text
        (a bit each), and a hash of both."""
        first = self.place - SPAN + 1
        at = first[:, None] + np.arange(CONTEXT)
        begin = np.concatenate([[0], self.ends])[self.row] if len(self.place) else np.empty(0, int)
        end = self.ends[self.row] if len(self.place) else begin
        text = np.where((at >= begin[:, None]) & (at < end[:, None]), self.data[np.clip(at, 0, max(0, len(self.data) - 1))], 0).astype(np.uint8)
        low, high = np.maximum(begin - first, 0), np.minimum(end - first - LENGTH, SPAN - 1)
        valid = ((np.uint64(2) << np.maximum(high, 0).astype(np.uint64)) - (np.uint64(1) << np.minimum(low, SPAN).astype(np.uint64))).astype(np.uint32)
        valid[high < low] = 0
        return text, valid, names(text, valid)


def names(text: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """A hash of each context and of the strings in it that count."""
    return mixed(rolling(text, CONTEXT)[:, 0] ^ valid) if len(text) else np.empty(0, np.uint64)


def anchors_of(text: np.ndarray) -> np.ndarray:
    """The anchors in the middle of some contexts."""
    middle = text[:, SPAN - 1:SPAN - 1 + GRAM]
    return np.maximum(rolling(middle, GRAM)[:, 0], np.uint64(1)) >> np.uint64(24) if len(text) else np.empty(0, np.uint64)


ENTRY = np.dtype([("doc", "<i8"), ("valid", "<u4"), ("shared", "u1"), ("text", "u1", (CONTEXT,))])
ANSWER = np.dtype([("name", "<u8"), ("anchor", "<u8"), ("doc", "<i8"), ("gone", "<u4")])


def notes(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Messages as rows of ``to, part, data``."""
    to, part, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(part, pa.int32()), pa.array(data, pa.binary())], ["to", "part", "data"])


def dealt(values: np.ndarray, to: np.ndarray, part: int) -> Iterator[tuple[int, int, bytes]]:
    """``values`` grouped by the partition they go to."""
    order = np.argsort(to, kind="stable")
    names, first = np.unique(to[order], return_index=True)
    for name, some in zip(names.tolist(), np.split(values[order], first[1:]), strict=len(names) > 0):
        yield name, part, zstandard.compress(some.tobytes(), 3)


def packed_anchors(values: np.ndarray) -> np.ndarray:
    """Ascending anchors (40 bits each) as their differences, which compress well."""
    return np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]


def unpacked_anchors(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(5, -1).astype(np.uint64)
    return np.cumsum((planes << np.arange(0, 40, 8, dtype=np.uint64)[:, None]).sum(axis=0), dtype=np.uint64)


def dealt_anchors(anchor: np.ndarray, to: np.ndarray, part: int) -> Iterator[tuple[int, int, bytes]]:
    """Anchors, ascending for each partition they go to, in as few bytes as possible."""
    order = np.argsort(to, kind="stable")
    targets, first = np.unique(to[order], return_index=True)
    for target, some in zip(targets.tolist(), np.split(anchor[order], first[1:]), strict=len(targets) > 0):
        yield target, part, zstandard.compress(packed_anchors(some).T.tobytes(), 3)


def anchor_notes(docs: DataFrame, partitions: int) -> DataFrame:
    """Every range's anchors, twice at most: as often as needed to see that several
    documents have one."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[np.ndarray]] = {}
        for batch in (part for whole in batches for part in slices(whole, 500)):
            texts, parts = Texts(batch.column("text")), batch.column("part").to_numpy()
            for part in np.unique(parts).tolist() if len(texts.place) else []:
                mine = parts[texts.row] == part
                anchor, row = texts.anchor[mine], texts.row[mine]
                order = np.lexsort((row, anchor))
                anchor, row = anchor[order], row[order]
                fresh = np.ones(len(anchor), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                seen.setdefault(part, []).append(anchor[fresh])
        for part in list(seen):
            anchor = np.sort(np.concatenate(seen.pop(part)))
            anchor = anchor[np.r_[True, True, anchor[2:] != anchor[:-2]][:len(anchor)]]
            to = (anchor % np.uint64(partitions)).astype(np.int32)
            yield notes(list(dealt_anchors(anchor, to, part)))

    return docs.select("part", "text").mapInArrow(tell, "to int, part int, data binary")


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range, its anchors that another document has as well."""
    parts, anchors = [], []
    for batch in batches:
        for part, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist(), strict=True):
            anchors.append(unpacked_anchors(data))
            parts.append(np.full(len(anchors[-1]), part, np.int32))
    if parts:
        anchor, part = np.concatenate(anchors), np.concatenate(parts)
        order = np.lexsort((part, anchor))
        anchor, part = anchor[order], part[order]
        same = np.r_[False, anchor[1:] == anchor[:-1], False]
        several = same[1:] | same[:-1]
        fresh = several & np.r_[True, ~same[1:-1] | (part[1:] != part[:-1])]
        yield notes(list(dealt_anchors(anchor[fresh], part[fresh], 0)))


def context_notes(partitions: int) -> Callable:
    """Tells what surrounds each shared anchor, once per range and distinct context."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, told, documents in streamed(batches):
            wanted, found = np.unique(np.concatenate([np.empty(0, np.uint64), *map(unpacked_anchors, told)])), []
            for batch in documents:
                texts = Texts(batch.column("text"))
                texts.keep(wanted)
                text, valid, name = texts.contexts()
                entries = np.zeros(len(name), ENTRY)
                entries["valid"], entries["text"] = valid, text
                entries["doc"] = batch.column("doc_id").to_numpy()[texts.row]
                found.append(distinct(entries, name))
            if found:
                entries = np.concatenate(found)
                entries = unambiguous(distinct(entries, names(entries["text"], entries["valid"])))
                yield notes(list(dealt(entries, (anchors_of(entries["text"]) % np.uint64(partitions)).astype(np.int32), part)))

    return tell


def changes(entries: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Where a new context begins among entries in order of their names."""
    if not len(name):
        return np.empty(0, bool)
    same = (name[1:] == name[:-1]) & (entries["valid"][1:] == entries["valid"][:-1])
    same[same] = (entries["text"][1:][same] == entries["text"][:-1][same]).all(axis=1)
    return np.r_[True, ~same]


def distinct(entries: np.ndarray, name: np.ndarray) -> np.ndarray:
    """One entry per context, of the smallest document; ``shared`` if others have it too."""
    order = np.lexsort((entries["doc"], name))
    entries, name = entries[order], name[order]
    first = np.flatnonzero(changes(entries, name))
    out = entries[first]
    if len(out):
        last = np.r_[first[1:], len(name)] - 1
        out["shared"] = np.maximum.reduceat(entries["shared"], first) | (entries["doc"][last] != entries["doc"][first])
    return out


def unambiguous(entries: np.ndarray) -> np.ndarray:
    """The contexts whose name no other one has; nothing is removed for the rest."""
    _, which, often = np.unique(names(entries["text"], entries["valid"]), return_inverse=True, return_counts=True)
    return entries[often[which] == 1]


def earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range's contexts, the strings in them that a smaller document has."""
    parts, found = [], []
    for batch in batches:
        for part, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist(), strict=True):
            found.append(np.frombuffer(zstandard.decompress(data), ENTRY))
            parts.append(np.full(len(found[-1]), part, np.int32))
    if not parts:
        return
    entries, part = np.concatenate(found), np.concatenate(parts)
    found.clear()
    name = names(entries["text"], entries["valid"])
    order = np.lexsort((entries["doc"], name))
    entries, part, name = entries[order], part[order], name[order]
    first = changes(entries, name)
    least = entries["doc"][np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
    gone = np.where(entries["doc"] > least, entries["valid"], np.uint32(0))
    # What is left to compare: different contexts of one anchor.
    anchor = anchors_of(entries["text"][first])
    _, which, often = np.unique(anchor, return_inverse=True, return_counts=True)
    several = often[which] > 1
    open_rows, anchor = np.flatnonzero(first)[several], anchor[several]
    if len(open_rows):
        some = entries[open_rows]
        windows = np.concatenate([rolling(some["text"][i:i + 100_000], LENGTH) for i in range(0, len(some), 100_000)])
        for j in range(SPAN):
            valid = np.flatnonzero(some["valid"] >> np.uint32(j) & np.uint32(1))
            key, doc = windows[valid, j] ^ mixed(anchor[valid]), some["doc"][valid]
            by = np.lexsort((doc, key))
            key, doc, valid = key[by], doc[by], valid[by]
            same = key[1:] == key[:-1]
            at = np.flatnonzero(same)
            same[at] = (some["text"][valid[at], j:j + LENGTH] == some["text"][valid[at + 1], j:j + LENGTH]).all(axis=1)
            begins = np.r_[True, ~same][:len(by)]
            least = doc[np.maximum.accumulate(np.where(begins, np.arange(len(by)), 0))] if len(by) else doc
            gone[open_rows[valid[doc > least]]] |= np.uint32(1 << j)
    told = (gone > 0) | (entries["shared"] > 0)
    answers = np.zeros(int(told.sum()), ANSWER)
    answers["name"], answers["anchor"] = name[told], anchors_of(entries["text"][told])
    answers["doc"], answers["gone"] = entries["doc"][told], gone[told]
    yield notes(list(dealt(answers, part[told], 0)))


def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as compressed blocks, one for each range in a batch: texts are most of
    what passes move, and take half the room so."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        order = np.argsort(part, kind="stable")
        targets, first = np.unique(part[order], return_index=True)
        table, rows = batch.select(["doc_id", "text"]), []
        for target, own in zip(targets.tolist(), np.split(order, first[1:]), strict=len(targets) > 0):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_batch(table.take(pa.array(own)))
            rows.append((target, 1, zstandard.compress(sink.getvalue(), 3)))
        yield notes(rows)


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], Iterator[pa.RecordBatch]]]:
    """``(range, what it was told, its documents)``; a partition holds one range."""
    rows = ((to, kind, data) for batch in batches for to, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    told = []
    for to, kind, data in rows:
        if kind:
            blocks = chain([data], (block for _, _, block in rows))
            yield to, told, (small for block in blocks for batch in pa.ipc.open_stream(zstandard.decompress(block)) for small in slices(batch, 500))
            return
        told.append(data)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes what the answers say and sums up each document."""
    for _, told, documents in streamed(batches):
        answers = np.concatenate([np.empty(0, ANSWER), *(np.frombuffer(zstandard.decompress(data), ANSWER) for data in told)])
        answers = answers[np.argsort(answers["name"])]
        anchors = np.unique(answers["anchor"])
        for batch in documents:
            texts, ids = Texts(batch.column("text")), batch.column("doc_id")
            texts.keep(anchors)
            _, valid, name = texts.contexts()
            gone = np.zeros(len(name), np.uint32)
            if len(name):
                at = np.minimum(np.searchsorted(answers["name"], name), len(answers) - 1)
                known = answers["name"][at] == name
                later = ids.to_numpy()[texts.row] > answers["doc"][at]
                gone = np.where(known, np.where(later, valid, answers["gone"][at]), np.uint32(0))
            starts = np.zeros(len(texts.data) + LENGTH, np.int32)
            for j in range(SPAN):
                starts[texts.place[gone >> np.uint32(j) & np.uint32(1) > 0] - SPAN + 1 + j + LENGTH] = 1
            total = np.cumsum(starts)
            removed = total[LENGTH:] > total[:-LENGTH]
            rows, begin = [], 0
            for doc, end in zip(ids.to_pylist(), texts.ends.tolist(), strict=True):
                out = removed[begin:end]
                rows.append((doc, end - begin, int(out.sum()), int((out[1:] > out[:-1]).sum()) + int(out[:1].sum()),
                             hashlib.sha256(texts.data[begin:end][~out].tobytes()).hexdigest()))
                begin = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()], strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` per row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes, null counts as empty. All strings are judged on the input, so
    a passage stays in the document with the smallest id that has it. Rows that share an
    id do not remove each other's text. Rows without an id count as earlier than all others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    rows, parts = with_ranges(docs.select("doc_id", "text"), "doc_id", wanted, "part")
    rows = rows.select("part", F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("doc_id"), "text")
    schema = "to int, part int, data binary"

    def gather(told: DataFrame, step: Callable, name: str) -> DataFrame:
        return stored(told.repartitionById(wanted, "to").mapInArrow(step, schema), name)

    def with_documents(told: DataFrame) -> DataFrame:
        return told.unionByName(rows.mapInArrow(sent, schema)).repartitionById(parts, "to").sortWithinPartitions("part")

    shared = gather(anchor_notes(rows, wanted), shared_anchors, "anchors")
    contexts = with_documents(shared).mapInArrow(context_notes(wanted), schema)
    answers = gather(contexts, earlier_strings, "answers")
    left = with_documents(answers).mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def unrepeated_documents(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(load(spark, location, "documents"))
