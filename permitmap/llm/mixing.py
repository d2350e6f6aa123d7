"""Mixing sources to target weights by Poisson replication.

A source that should make up a share of the mixture gets a repetition rate: the
volume it should have over the volume it has. Each document is then repeated a
Poisson-distributed number of times with that mean, so rare sources are repeated,
common ones thinned out, and every copy is decided by the document alone. All of it
is DataFrame functions; a source's size plays no role in how rows are dealt out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, stored

# Exponent for the volumes of sources: 1 keeps their proportions, 0 makes all equal.
EVENNESS = 0.7
# Rates of up to this many sources are broadcast (about 5 MB).
BROADCAST_SOURCES = 10_000
# Poisson counts are split into draws with a mean of at most this, so that the
# probability of no event stays far above the smallest double.
LARGEST_MEAN = 64.0


def volume(text: str = "text") -> Column:
    """What weights are measured in: characters, at least one per document."""
    return F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).cast("double")


def target_weights(docs: DataFrame, source: str = "source", text: str = "text", evenness: float = EVENNESS) -> DataFrame:
    """``(source, weight)`` proportional to each source's volume to a power."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(volume(text)), F.lit(evenness)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, rate)``: the mean number of copies that gives each source its share
    of a mixture as large as ``docs``. Sources without a positive weight get rate 0."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(volume(text)).alias("size"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.max("weight").alias("weight"))
    joined = stored(sizes.alias("s").join(wanted.alias("w"), F.expr("s.source <=> w.source"), "left")
                    .selectExpr("s.source", "s.size", "coalesce(w.weight, 0D) AS weight"), "sizes")
    total = joined.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    return joined.select("source", (F.col("weight") * (total["size"] or 0.0) / (total["weight"] or 1.0) / F.col("size")).alias("rate"))


def poisson_count(rate: Column, seed: Column) -> Column:
    """The Poisson count with mean ``rate`` that a hash of ``seed`` selects.

    Inverts the distribution: the hash is a number between 0 and 1, and the count is
    how many cumulative probabilities it exceeds. Means above 64 are sums of draws.
    """
    draws = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = rate / draws
    steps = int(LARGEST_MEAN + 12 * math.sqrt(LARGEST_MEAN) + 20)

    def draw(number: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, number), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("count"))
        most = F.least(F.ceil(mean + 12 * F.sqrt(mean) + 20), F.lit(steps)).cast("int")
        return F.aggregate(
            F.sequence(F.lit(1), most), start,
            lambda s, k: F.struct((s["p"] * mean / k).alias("p"), (s["sum"] + s["p"] * mean / k).alias("sum"),
                                  (s["count"] + (uniform > s["sum"]).cast("int")).alias("count")),
            lambda s: s["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, number: total + draw(number))


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text",
                key: str = "doc_id", seed: int = 42) -> DataFrame:
    """``docs`` with each row repeated so that sources reach their ``weights``.

    Returns the columns of ``docs`` in random order over all partitions; rows may
    occur several times or not at all. Null is a source like any other. Weights are
    shares of the characters and need not add up to one; sources without a positive
    weight do not occur in the result. Which rows are repeated depends on ``key``,
    the text and ``seed`` only, so repeated input rows are repeated alike.
    """
    rates = stored(repetition_rates(docs, weights, source, text), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # Rows travel as one column, so that names of theirs cannot clash with the ones made here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("of"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"))
    copies = (rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
              .select("row", "draw", poisson_count(F.col("rate"), F.col("draw")).alias("copies"))
              .where("copies > 0")
              .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .select("row", F.xxhash64("draw", "copy", F.lit("place")).alias("place")))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")


def balanced_corpus(spark: SparkSession, location: str) -> DataFrame:
    """All documents, mixed so that small sources count for more than their volume."""
    docs = load(spark, location, "documents")
    return mix_sources(docs, target_weights(docs))
