"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority vote of its shingles' hashes.
Fingerprints that differ in few bits are found with the generalised pigeonhole
principle: bits that vary together are grouped into parts, each part gets a
threshold of its own, and two fingerprints within the allowed distance must be
within the threshold on at least one part. Parts and thresholds are chosen by
dynamic programming over the estimated number of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, shingle_hashes, slices, stored
from permitmap.operators.graph import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints that one group of candidates may hold; larger groups are split exactly.
GROUP_ROWS = 4096


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    hashes = shingle_hashes(text, size)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py(), size) for t in batch.column(1)], pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", text).mapInArrow(add, "doc_id bigint, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many have bits i and j both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in (part for whole in batches for part in slices(whole, 100_000)):
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
            total += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BITS * BITS), pa.int32()), pa.array([total, *both.ravel()], pa.float64())], ["cell", "n"])

    sums = dict(prints.select("fingerprint").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect())
    return int(sums.get(-1, 0)), np.array([sums.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_parts(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """All bits in ``parts`` groups of nearly equal size, correlated bits together."""
    share = both / max(1, total)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    free, found = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: (alike[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < (BITS - sum(map(len, found))) // (parts - k):
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.discard(group[-1])
        found.append(sorted(group))
    return found


def estimated_pairs(total: int, mean: np.ndarray, part: list[int], threshold: int) -> float:
    """Expected pairs within ``threshold`` on a part, from how often its bits differ."""
    near = np.zeros(threshold + 1)
    near[0] = 1.0
    for bit in part:
        differ = 2 * mean[bit] * (1 - mean[bit])
        near = near * (1 - differ) + np.concatenate([[0], near[:-1]]) * differ
    return total * total / 2 * near.sum()


def allot_thresholds(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, at the least estimated cost.

    Two fingerprints that exceed threshold ``t`` on every part differ in at least the
    sum of ``t + 1`` bits, so thresholds whose ``t + 1`` add up to ``distance + 1`` miss
    nothing. A part with ``t = -1`` is not looked at. A part costs its estimated
    candidate pairs plus one probe per way to leave ``t`` of its bits open.
    """
    mean, options = np.diag(both) / max(1, total), []
    for count in range(1, distance + 3):
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in correlated_parts(total, both, count):
            cost = [0.0] + [estimated_pairs(total, mean, part, t) + total * comb(len(part), t) for t in range(distance + 1)]
            best = {spent: min(((best[spent - use][0] + cost[use], best[spent - use][1] + ([(part, use - 1)] if use else []))
                                for use in range(spent + 1) if spent - use in best), key=lambda x: x[0])
                    for spent in range(distance + 2)}
        options.append(best[distance + 1])
    return min(options, key=lambda x: x[0])[1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def mask_of(bits: list[int] | tuple[int, ...]) -> int:
    """A mask with the given bits, counted from the left."""
    return sum(1 << (BITS - 1 - b) for b in bits)


def finer(mask: int, distance: int) -> list[int]:
    """Masks that keep ``mask``'s bits and one of ``distance + 1`` shares of the others.

    Two fingerprints that agree on ``mask`` and differ in at most ``distance`` bits
    agree on one of them.
    """
    rest = [b for b in range(BITS) if not mask >> (BITS - 1 - b) & 1]
    return [mask | mask_of(rest[i::distance + 1]) for i in range(distance + 1) if rest[i::distance + 1]]


def candidate_groups(prints: DataFrame, parts: list[tuple[list[int], int]], distance: int, group_rows: int) -> DataFrame:
    """``(mask, value, fingerprint, doc_id)``: fingerprints equal under a mask are
    candidates. Groups over ``group_rows`` are split under finer masks."""
    masks = sorted({mask_of(part) & ~mask_of(leave) for part, t in parts for leave in combinations(part, t)})
    level = prints.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)) for m in masks])))
    done = None
    while True:
        level = level.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        # Under a mask with r bits left open a group has at most 2^r distinct fingerprints.
        large = stored(level.groupBy("mask", "value").count().where(F.col("count") > group_rows)
                       .where(F.bit_count(F.col("mask")) < BITS - group_rows.bit_length()).select("mask", "value"), "large")
        found = large.select("mask").distinct().collect()
        small = level.join(large, ["mask", "value"], "left_anti") if found else level
        done = small if done is None else done.unionByName(small)
        if not found:
            return done
        next_masks = F.create_map(*[x for r in found for x in (
            F.lit(r["mask"]), F.array(*[F.lit(signed(m)) for m in finer(r["mask"] % (1 << BITS), distance)]))])
        level = stored(level.join(large, ["mask", "value"], "left_semi").withColumn("mask", F.explode(next_masks[F.col("mask")]))
                       .select(*prints.columns, "mask"), "split")


def forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that connect all fingerprints so linked, without cycles."""
    label, links = np.arange(len(values)), []
    for i in range(1, len(values)):
        near = np.bitwise_count(values[:i] ^ values[i]) <= distance
        for other in np.unique(label[:i][near]):
            links.append((i, int(other)))
            label[:i + 1][label[:i + 1] == other] = i
        label[i] = i
    return links


def link_groups(groups: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)``: documents linked within each candidate group, as a forest."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        ended = False
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            rows = held if ended else np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)]) if rows.shape[1] else np.empty(0, int)
            cuts = np.r_[starts, rows.shape[1]] if ended else starts
            held = rows[:, cuts[-1]:] if len(cuts) else rows
            found = []
            sizes = np.diff(cuts)
            for k in np.flatnonzero(sizes > 1):
                values, ids = rows[2, cuts[k]:cuts[k + 1]].astype(np.uint64), rows[3, cuts[k]:cuts[k + 1]]
                found += [(int(ids[a]), int(ids[b])) for a, b in forest(values, distance)]
            src, dst = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    columns = ["mask", "value", "fingerprint", "doc_id"]
    dealt = groups.select(*columns).repartition("mask", "value").sortWithinPartitions("mask", "value")
    return dealt.mapInArrow(link, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, text: str = "text",
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable by links. Documents with equal
    fingerprints are compared once, by the smallest of their ids. Texts without words
    have fingerprint 0 and are linked like any others. Rows without an id keep their
    fingerprint, link with nothing and have no component.
    """
    prints = stored(fingerprints(docs, size, text), "fingerprints")
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    parts = allot_thresholds(*bit_statistics(distinct), distance)
    links = link_groups(candidate_groups(distinct, parts, distance, group_rows), distance)
    components = connected_components(links).withColumnsRenamed({"node": "doc_id"})
    joined = stored(distinct.join(components, "doc_id", "left")
                    .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")), "components")
    return prints.join(joined, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(load(spark, location, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
