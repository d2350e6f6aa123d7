"""Language identification with multinomial naive Bayes.

Each text is a bag of hashed character n-grams. Training sums the counts per language
and turns them into log probabilities; the resulting matrix (buckets x languages)
is broadcast, and texts are scored in Arrow batches, each as a sparse row of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, slices, unused

BUCKETS = 1 << 14
# Labelled rows that the model is fitted on, in expectation, drawn by a hash of the text.
FIT_ROWS = 20_000
UNDETERMINED = "und"
# Texts whose sparse counts are held at once.
BLOCK = 64


@dataclass
class LanguageModel:
    """``weights`` holds one log probability per bucket and language; its last row is
    the languages' own."""

    languages: list[str]
    weights: np.ndarray


def gram_counts(text: str | None, buckets: int) -> np.ndarray:
    """How many 1-, 2- and 3-character grams of a text fall in each bucket (a power of two)."""
    one = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    two = one[:-1] * np.uint32(0x01000193) + one[1:]
    three = two[:-1] * np.uint32(0x01000193) + one[2:]
    grams = np.concatenate([one, two ^ np.uint32(1 << 30), three ^ np.uint32(1 << 31)]) * np.uint32(2654435761)
    return np.bincount(grams >> np.uint32(33 - buckets.bit_length()), minlength=buckets)


def log_likelihoods(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's joint log probability with each language, and its number of grams."""
    buckets, found, often = len(weights) - 1, [], []
    for text in texts:
        counts = gram_counts(text.as_py(), buckets)
        found.append(np.append(np.flatnonzero(counts), buckets))
        often.append(np.append(counts[found[-1][:-1]], 1))
    sizes = np.array([len(f) for f in found])
    terms = weights[np.concatenate(found)] * np.concatenate(often)[:, None]
    return np.add.reduceat(terms, np.cumsum(sizes) - sizes), np.array([n.sum() - 1 for n in often])


def sample_rows(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``columns`` (all rows if
    there are fewer)."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       fit_rows: int = FIT_ROWS, buckets: int = BUCKETS) -> LanguageModel:
    """Fit on at most about ``fit_rows`` rows of ``labelled`` with a language.

    Counts are summed on the executors. Without any labelled row the model knows
    no language and every prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for text, name in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                sums[name] = sums.get(name, 0) + gram_counts(text.as_py(), buckets)
                docs[name] = docs.get(name, 0) + 1
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(used) + 1)), pa.array([-1, *used.tolist()], pa.int32()),
                 pa.array([docs[name], *total[used].tolist()], pa.float64())], ["lang", "bucket", "n"])

    counted = (sample_rows(rows, fit_rows, "text").mapInArrow(count, "lang string, bucket int, n double")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counted["lang"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    totals = np.zeros((buckets + 1, len(languages)))
    totals[counted["bucket"].to_numpy(), [place[n] for n in names]] = counted["n"].to_numpy()
    docs, grams = totals[-1:], totals[:-1] + 0.5
    return LanguageModel(languages, np.log(np.vstack([grams / grams.sum(0), docs / max(1, docs.sum())])))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``lang_pred`` and ``score`` for every row of ``docs``.

    A null text or one without a letter is ``und`` with score 0. Ties go to the
    language that sorts first. The score is the posterior probability under a
    likelihood tempered by the square root of the text's length, so that long
    texts do not all score exactly 1.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    picked = docs.select(*[F.col(c) for c in keep], F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias(unused(docs, "known_text")))
    schema = docs.select(*keep, F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in (part for whole in batches for part in slices(whole, BLOCK)):
            texts = batch.column(batch.num_columns - 1)
            labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if m.languages:
                logs, grams = log_likelihoods(texts, m.weights)
                logs /= np.sqrt(np.maximum(1, grams))[:, None]
                best, top = logs.argmax(1), 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                for i in np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)):
                    labels[i], scores[i] = m.languages[best[i]], float(top[i])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                [*keep, "lang_pred", "score"])

    return picked.mapInArrow(score, schema)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the other three quarters.

    Documents whose id has a CRC-32 of remainder 2 modulo 4 are held out of
    training (``held_out``), so their predictions measure the model's accuracy.
    """
    docs = load(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
