"""How quality filters interact: what each one removes, depending on which ran before it.

Instead of running the filters in every order, each document becomes a 32-bit word with a
bit for each subset of the five filters, set if the document survives that subset.
Counting the set bits at each position over many words gives the survivors of every
subset, and differences between subsets give what a filter removes at any place in any
order. The words are counted with carry-save adders, which add up three words into two at
all 32 positions at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, stored

# Short, repetitive, shouting, symbols, copy of an earlier document; bit i of a set stands for letter i.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
SUBSETS = 1 << len(FILTERS)
COUNTS = ["documents", "good", "toxic"]
# By the filters that a document fails: its word of surviving subsets.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def text_failures(text: bytes, characters: int) -> int:
    """Which of the filters that look at one text alone it fails."""
    words = text.split()
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, failed)`` per row of ``docs(doc_id, source, text)``: the set of
    filters that each document fails, as bits.

    Null texts count as empty. A copy is a document whose text a document with a smaller
    id has as well; rows without an id are never copies and make none.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            data = texts.cast(pa.binary()).to_pylist()
            failed = [text_failures(t, n) for t, n in zip(data, pc.utf8_length(texts).to_pylist(), strict=True)]
            digest = [hashlib.sha256(t).digest() for t in data]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(failed, pa.int32()), pa.array(digest, pa.binary())],
                                             ["doc_id", "source", "failed", "digest"])

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    marked = stored(rows.mapInArrow(mark, f"doc_id {dict(docs.dtypes)['doc_id']}, source string, failed int, digest binary"), "failures")
    first = stored(marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"), "copied")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int") * (1 << FILTERS.index("E"))
    return marked.join(first, "digest", "left").select("doc_id", "source", F.col("failed").bitwiseOR(copy).alias("failed"))


def set_bits(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` (32 bits each) have the bit at each position set."""
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        for word in words:
            total += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def surviving_subsets(marked: DataFrame) -> DataFrame:
    """``(part, subset, documents, good, toxic)``: how many documents of each part survive
    each subset of the filters, of all and of those labelled.

    ``marked`` has ``part, failed, good, toxic``, the labels as booleans.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code, words = parts.indices.to_numpy(), WORDS[batch.column("failed").to_numpy()]
            order = np.argsort(code, kind="stable")
            cuts = np.cumsum(np.bincount(code, minlength=len(parts.dictionary)))[:-1]
            held = [np.ones(len(code), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS[1:])]
            found = [np.concatenate([set_bits(words[own[chosen[own]]]) for own in np.split(order, cuts)]) for chosen in held]
            part = parts.dictionary.take(pa.array(np.repeat(np.arange(len(parts.dictionary)), SUBSETS)))
            subset = np.tile(np.arange(SUBSETS, dtype=np.int32), len(parts.dictionary))
            yield pa.RecordBatch.from_arrays([part, *map(pa.array, (subset, *found))], ["part", "subset", *COUNTS])

    schema = "part string, subset int, " + ", ".join(f"{c} bigint" for c in COUNTS)
    counted = marked.select("part", "failed", *COUNTS[1:]).mapInArrow(count, schema)
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in COUNTS))


def filter_orders(survivors: DataFrame) -> DataFrame:
    """What every filter removes at every place in every order, from :func:`surviving_subsets`.

    Columns: ``part, filter_order, step`` (from 1), ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail the filter but were removed earlier), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (labelled documents removed) and
    ``shapley`` (removed by the filter, added up over all orders).
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = np.array([[1 << FILTERS.index(letter) for letter in order] for order in orders])
    after = np.cumsum(bits, axis=1).ravel()
    bit = bits.ravel()
    before = after - bit
    share = np.zeros((SUBSETS, SUBSETS), np.int64)
    for one in (1 << i for i in range(len(FILTERS))):
        for subset in range(SUBSETS):
            if not subset & one:
                earlier = subset.bit_count()
                ways = factorial(earlier) * factorial(len(FILTERS) - 1 - earlier)
                share[one, subset] += ways
                share[one, subset | one] -= ways
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                kept, good, toxic = np.array([[s[c] for c in COUNTS] for s in row["subsets"]]).T
                removed = kept[before] - kept[after]
                columns = [kept[after], removed, kept[0] - kept[bit] - removed, kept[SUBSETS - 1 - bit] - kept[-1],
                           good[before] - good[after], toxic[before] - toxic[after], share[bit] @ kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(bit), pa.string()), pa.array(np.repeat(orders, len(FILTERS)).tolist(), pa.string()),
                     pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))), *map(pa.array, columns)], names)

    subsets = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *COUNTS))).alias("subsets"))
    return subsets.mapInArrow(spread, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in names[3:]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_orders` for ``docs(doc_id, source, text)``, by source (null: empty).

    ``labels(doc_id, quality, toxic)`` mark good (quality 1) and toxic documents; of
    repeated labels one that marks the document is enough.
    """
    marks = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labelled = labels.groupBy("doc_id").agg(*marks)
    marked = failed_filters(docs).join(labelled, "doc_id", "left")
    return filter_orders(surviving_subsets(marked.select(F.col("source").alias("part"), "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in COUNTS[1:]))))


def document_filters(spark: SparkSession, location: str) -> DataFrame:
    """The interaction of the five filters on all documents."""
    return audit_filters(load(spark, location, "documents"), load(spark, location, "labels"))
