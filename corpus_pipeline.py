"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, and its result is written to
Parquet before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm import mixing, packing, quality, secrets, simhash
from permitmap.llm.texts import load, stored, unused


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose quality score is below the acceptance score.

    The classifier learns from the labelled ones among ``docs``.
    """
    model = quality.fit_quality_model(docs, load(spark, location, "labels").where(~quality.held_out()))
    score = unused(docs, "quality_score")
    return quality.score_quality(docs, model, out=score).where(F.col(score) >= quality.ACCEPT_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows that share an id are judged by their own texts; rows without an id all stay.
    """
    row = unused(docs, "row_number")
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        numbered = docs.withColumn(row, F.col("doc_id"))
    else:
        numbered = stored(docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "numbered")
    found = simhash.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    grouped = stored(found.join(numbered.select(row, "doc_id"), row), "grouped")
    first = grouped.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first")).select(F.col("first")[row].alias(row))
    copies = stored(grouped.select(row).join(first, row, "left_anti"), "copies")
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and thin out documents so that small sources count for more."""
    return mixing.mix_sources(docs, mixing.target_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Place the documents' tokens in windows of 4,096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the ``documents`` table below ``location``."""
    docs = load(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
