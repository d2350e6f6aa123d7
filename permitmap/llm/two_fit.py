"""Packing tokenised documents into as few sequences as possible by best-two-fit.

A sequence is first filled greedily, longest document first. If room is left, its smallest
document is exchanged for two unpacked ones that fill the room and its place more tightly.
Documents of equal length are interchangeable, so a task works on the number of documents
of each length and repeats a filling for as long as its lengths last.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, stored

WINDOW = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces that one packing task holds in memory (about 100 bytes each).
PIECES_PER_TASK = 200_000
# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_encoder(path: str):
    """A fast encoder for a byte-level vocabulary file, whose ids are its merges' ranks.

    Such files write a byte that is no printable character as the next one from U+0100 on.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for each piece of ``docs(doc_id, text)``.

    Only documents longer than ``window`` are cut: into full windows, with the rest in
    front. Every document ends with one end-of-document id.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                starts = [0, *range(len(ids) % window or window, len(ids), window)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((key, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def tighter_pair(free: int, left: Counter, room: int, smallest: int) -> tuple[int, int] | None:
    """The two unpacked lengths that fill ``room + smallest`` best, if better than ``smallest``.

    ``free`` has a bit for each length in ``left``. Neither of the two fits into ``room``.
    """
    place, best, pair = room + smallest, smallest, None
    one = (free & ((1 << smallest) - 1)).bit_length() - 1
    while 2 * one > best:
        other = (free & ((1 << min(one, place - one) + 1) - 1)).bit_length() - 1
        if other == one and left[one] < 2:
            other = (free & ((1 << one) - 1)).bit_length() - 1
        if other > 0 and one + other > best:
            best, pair = one + other, (one, other)
            if best == place:
                break
        one = (free & ((1 << one) - 1)).bit_length() - 1
    return pair


def best_two_fit(lengths: np.ndarray, window: int = WINDOW) -> Iterator[tuple[Counter, int]]:
    """How to fill sequences with documents of these lengths: the number of documents of
    each length in a sequence, and how many sequences in a row are filled so."""
    left = Counter(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True)))
    free = sum(1 << length for length in left)
    while free:
        room, filling, unused = window, Counter(), free
        while (length := (unused & ((1 << room + 1) - 1)).bit_length() - 1) > 0:
            filling[length] = min(left[length], room // length)
            room -= length * filling[length]
            if filling[length] == left[length]:
                unused ^= 1 << length
        needed = filling
        if room and filling.total() > 1:
            smallest = min(filling)
            pair = tighter_pair(unused, left - filling, room, smallest)
            if pair:
                needed = filling + Counter(pair)
                filling = needed - Counter([smallest])
        times = 1 + min((left[length] - needed[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            left[length] -= n * times
            if not left[length]:
                free ^= 1 << length
        yield filling, times


def placed(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    first = dict(zip(*(x.tolist() for x in np.unique(lengths[order], return_index=True)), strict=True))
    opened = 0
    for filling, times in best_two_fit(lengths, window):
        at = 0
        for length, n in filling.items():
            rows = order[first[length]:first[length] + n * times]
            first[length] += n * times
            sequence[rows] = np.repeat(np.arange(opened, opened + times), n)
            offset[rows] = np.tile(np.arange(at, at + n * length, length), times)
            at += n * length
        opened += times
    return sequence, offset


def pack_tightly(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into as few sequences of ``window`` tokens as possible.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Null and empty texts are a lone end-of-document id; repeated rows are packed
    as often as they occur. Pieces are dealt out at random to packing tasks, each of which
    may leave one sequence half full.
    """
    pieces = stored(cut_documents(docs, tokenizer, window), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(tasks)).cast("int"))
    names = [*pieces.columns, "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = placed(table["length"].to_numpy(), window)
            sequence += table["task"].to_numpy().astype(np.int64) << 32
            packed = table.drop(["task"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from packed.to_batches(max_chunksize=10_000)

    return dealt.repartitionById(tasks, "task").mapInArrow(pack, ", ".join(f"{n} {'int' if n == 'piece' else 'bigint'}" for n in names))


def tightly_packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.

    ``tokenizer_dir`` holds the vocabulary file (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_tightly(load(spark, location, "documents"), path)
