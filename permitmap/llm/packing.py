"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows; what is left of
every document is one piece. Pieces are dealt to packing tasks by a hash, and each
task places its pieces, longest first, into the open window whose remaining
capacity is the tightest fit. A segment tree over the possible capacities finds
that window in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, slices, stored

WINDOW = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces that one packing task holds in memory (about 100 bytes each).
PIECES_PER_TASK = 200_000
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000
LETTER = "[a-zÀ-ÖØ-öø-ÿ]"
# Where a word meets the mark behind it.
WORD_END = f"({LETTER})([,.;:!?])"


class WordEncoder:
    """Token ids of texts, looked up word by word.

    For a vocabulary that drops white space and splits at it and between letters and
    punctuation, a text's ids are those of its words and marks in order, so each distinct
    one is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Which ids end a word, if the vocabulary marks them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 20, np.int64)
        self.used = 0

    def _encoded(self, words: list[str], lettered: bool) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and where those of each word end.

        Words of letters only are one unit each, so they are encoded as one text and told
        apart by the ids that end a word.
        """
        if lettered:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(words):
                return ids, ends
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(ids) for ids in found])

    def _learn(self, words: list[str], lettered: bool) -> None:
        for start in range(0, len(words), 2000):
            some, n = words[start:start + 2000], len(self.places)
            ids, ends = self._encoded(some, lettered)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * len(self.ids) + len(ids))
            if n + len(some) >= len(self.ends):
                self.ends = np.resize(self.ends, 2 * len(self.ends) + len(some))
            self.ids[self.used:self.used + len(ids)] = ids
            self.ends[n + 1:n + 1 + len(some)] = self.used + ends
            self.used += len(ids)
            self.places.update(zip(some, range(n, n + len(some)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids end."""
        spaced = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        lists = pc.split_pattern(pc.replace_substring_regex(spaced, WORD_END, r"\1 \2"), " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.places]
        lettered = pc.match_substring_regex(pa.array(new, pa.string()), f"^{LETTER}+$").to_pylist()
        self._learn(list(compress(new, lettered)), True)
        self._learn([w for w, plain in zip(new, lettered, strict=True) if not plain], False)
        place = np.fromiter((self.places[w] for w in words), np.int64, len(words))[coded.indices.to_numpy()]
        begin, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        until = np.cumsum(size)
        ids = self.ids[np.repeat(begin - until + size, size) + np.arange(until[-1] if len(until) else 0)]
        words_until = np.cumsum(pc.list_value_length(lists).to_numpy())
        return ids, np.concatenate([[0], until])[words_until]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


class CapacityTree:
    """Open windows by remaining capacity; finds the smallest one that suffices."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        if len(self.open[capacity]) == 1:
            self._mark(capacity, 1)

    def _mark(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """``(capacity, sequence)`` of the tightest window with room for ``size``."""
        node, count = size + self.leaves, self.count
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            self._mark(capacity, -1)
        return capacity, sequence


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed by best-fit decreasing."""
    tree, opened = CapacityTree(window), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        found = tree.take(size)
        if found is None:
            found, opened = (window, opened), opened + 1
        capacity, sequence[i] = found
        offset[i] = window - capacity
        if capacity > size:
            tree.add(capacity - size, int(sequence[i]))
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of each ``docs(doc_id, text)``: full windows, then the rest.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens``. Every document ends
    with one end-of-document id, so that empty ones have a piece too.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1000)):
            ids, ends = encoder.encode(batch.column("text"))
            rows, start = [], 0
            for key, end in zip(batch.column("doc_id").to_pylist(), ends.tolist(), strict=True):
                own = np.append(ids[start:end], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                rows += [(key, i, len(p := own[i:i + window]), zlib.crc32(p.tobytes()), len(own)) for i in range(0, len(own), window)]
                start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window`` tokens.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Null and empty texts are a lone end-of-document id;
    repeated rows are packed as often as they occur. Pieces are dealt out at random,
    so the number of half-filled windows is that of the packing tasks, about one
    per 200,000 pieces.
    """
    pieces = stored(cut_documents(docs, tokenizer, window), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    names = [*pieces.columns, "sequence_id", "offset"]
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(tasks)).cast("int"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = best_fit(table["length"].to_numpy(), window)
            task = table["task"].to_numpy().astype(np.int64)
            packed = table.drop(["task"]).append_column("sequence_id", pa.array(task << 32 | sequence)).append_column("offset", pa.array(offset))
            yield from packed.to_batches(max_chunksize=10_000)

    return dealt.repartitionById(tasks, "task").mapInArrow(pack, ", ".join(f"{n} bigint" for n in names))


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 4,096 tokens.

    ``tokenizer_dir`` holds the vocabulary file (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(load(spark, location, "documents"), path)
