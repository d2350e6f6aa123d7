"""Document fingerprints: every shingle hash below a fixed fraction of the range.

Because the threshold is the same for every text, the sketch of several texts together is
the union of theirs, and the share of one sketch found in another estimates how much of the
one text the other contains, however unequal their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitmap.llm.texts import shingle_hashes

SHINGLE_WORDS = 5
# One shingle hash in four is kept.
SCALE = 4


def sketch(text: str | None, size: int = SHINGLE_WORDS, scale: int = SCALE) -> np.ndarray:
    """The distinct kept hashes of a text, as ascending 32-bit numbers."""
    hashes = (shingle_hashes(text, size) >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes[hashes < np.uint32((1 << 32) // scale)])


def merged(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of several texts together."""
    return np.unique(np.concatenate([np.empty(0, np.uint32), *sketches]))


def to_text(values: np.ndarray) -> str:
    """A sketch as text: eight hexadecimal digits per kept hash, ascending."""
    return values.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller sketch's shingles that the other text has too.

    Two sketches without hashes (texts of few words, or none) are alike (1); one such
    sketch is unlike any other.
    """
    small = min(len(a), len(b))
    if not small:
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / small


def fingerprint_documents(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """All columns of ``docs`` plus ``out``, the text's sketch (null counts as
    empty). A column already called ``out`` is replaced."""
    kept = [c for c in docs.columns if c != out]
    schema = docs.select(*kept, F.lit("").cast("string").alias(out)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [to_text(sketch(t.as_py())) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*kept, out])

    return docs.select(*kept).mapInArrow(add, schema)
