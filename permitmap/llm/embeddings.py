"""Near-duplicate vectors: small-world graphs per shard, queried by every vector.

Equal vectors are compared once. Each shard's task builds a graph over its vectors,
widens the search beam until an audit of its recall passes, and then answers the
vectors of all shards as they stream by. Links are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.hnsw import BATCH, Index
from permitmap.llm.texts import load, stored
from permitmap.operators.graph import connected_components

MIN_COSINE = 0.9
# A shard's vectors and graph must fit in a worker's memory.
SHARD_ROWS = 200_000
# Smaller tables are split further for more tasks, but not below this: every shard gets a copy of all vectors.
LEAST_SHARD_ROWS = 1_500
# Beams that are still full of links at this width give way to a scan of the shard.
WIDEST_BEAM = 256
# Vectors that a scan compares with the whole shard at once.
SCAN_ROWS = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, safe for components of any finite size."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Shard:
    """The vectors of one shard, their graph, and the links found so far."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, cosine: float):
        self.ids, self.copies, self.exact, self.cosine = ids, copies, unit(vectors), cosine
        self.index = Index(self.exact)
        self.beam = self.index.audited_beam(cosine, widest=WIDEST_BEAM)
        self.label = np.arange(len(ids))

    def linked(self, queries: np.ndarray) -> list[np.ndarray]:
        """Rows of the shard linked to each query."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(queries)
        slack, left, beam = self.cosine - 1e-4, np.arange(len(queries)), self.beam
        single = queries.astype(np.float32)
        while len(left):
            if beam > min(WIDEST_BEAM, len(self.ids) - 1):
                for some in np.split(left, range(SCAN_ROWS, len(left), SCAN_ROWS)):
                    for at, near in zip(some, queries[some] @ self.exact.T >= self.cosine, strict=True):
                        out[at] = np.flatnonzero(near)
                break
            sims, rows = self.index.search(single[left], beam)
            full = sims.min(1) >= slack
            for k in np.flatnonzero(~full & (sims.max(1) >= slack)):
                near = rows[k][sims[k] >= slack]
                out[left[k]] = near[self.exact[near] @ queries[left[k]] >= self.cosine]
            left, beam = left[full], 2 * beam
        return out

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> list[tuple[int, int | None, int]]:
        """``(vec_id, other, links)``: each query's number of links in the shard, and links
        that connect what is linked."""
        out = []
        for start in range(0, len(ids), BATCH):
            for vec_id, near in zip(ids[start:start + BATCH].tolist(), self.linked(unit(vectors[start:start + BATCH])), strict=True):
                if len(near):
                    first, *others = np.unique(self.label[near]).tolist()
                    out.append((vec_id, int(self.ids[first]), int(self.copies[near].sum())))
                    for other in others:
                        out.append((int(self.ids[other]), int(self.ids[first]), 0))
                        self.label[self.label == other] = first
        return out


def near_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors(vec_id, embedding)``.

    Vectors with a cosine of at least ``cosine`` are linked. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the rows that have it. Vectors that are null, empty, zero or hold null
    or non-finite components have no links, vectors of different lengths none with each
    other. Rows without an id count as other rows' links but have no component.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, F.transform("embedding", lambda x: x.cast("double"))).alias("vector"))
    rows = rows.withColumn("hash", F.xxhash64("vector"))
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("hash", "vector")
                      .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id IS NOT NULL"), "vectors")
    rows_to_place = distinct.count()
    shards = max(1, -(-rows_to_place // shard_rows), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows_to_place // LEAST_SHARD_ROWS)))
    placed = (distinct.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("asks", F.pmod(F.xxhash64("id"), F.lit(shards)) != F.col("shard"))
              .withColumn("size", F.size("vector")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple]] = {}
        shards: dict[int, Shard] = {}

        def answers(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec_id", "other", "links"])

        def finish() -> Iterator[pa.RecordBatch]:
            for size, held in parts.items():
                ids, copies, own = (np.concatenate(x) for x in zip(*held, strict=True))
                shards[size] = Shard(ids, copies, own, cosine)
                yield answers(shards[size].answer(ids, own))
            parts.clear()

        for batch in batches:
            ids, copies, sizes = (batch.column(c).to_numpy() for c in ("id", "copies", "size"))
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            # Own rows come first: the graphs are built when those of every length are here.
            for asking in (False, True):
                if asking and asks.any():
                    yield from finish()
                for size in np.unique(sizes[asks == asking]).tolist():
                    mine = np.flatnonzero((sizes == size) & (asks == asking))
                    some = batch.column("vector").take(pa.array(mine)).flatten().to_numpy().reshape(-1, size)
                    if not asking:
                        parts.setdefault(size, []).append((ids[mine], copies[mine], some))
                    elif size in shards:
                        yield answers(shards[size].answer(ids[mine], some))
        yield from finish()

    columns = placed.select("shard", "asks", "size", "id", "copies", "vector")
    links = stored(columns.repartitionById(shards, "shard").sortWithinPartitions("asks").mapInArrow(link, "vec_id bigint, other bigint, links bigint"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "id")
    components = connected_components(links, "vec_id", "other").withColumnRenamed("node", "id")
    classes = stored(distinct.select("id", "hash", "vector").join(counts, "id", "left").join(components, "id", "left")
                     .select("hash", "vector", F.greatest(F.coalesce("links", F.lit(1)) - 1, F.lit(0)).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")), "classes")
    joined = rows.join(classes, ["hash", "vector"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return near_vectors(load(spark, location, "embeddings"))
