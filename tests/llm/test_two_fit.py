"""Packing by best-two-fit, compared with one sequence at a time. All texts are made up for the test."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from permitmap.llm import two_fit


def one_at_a_time(lengths, window):
    """Best-two-fit on a plain list of lengths."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        room, held, rest = window, [], []
        for length in left:
            if length <= room:
                held.append(length)
                room -= length
            else:
                rest.append(length)
        if room and len(held) > 1:
            pairs = [(a + b, a, b) for i, a in enumerate(rest) for b in rest[i + 1:] if held[-1] < a + b <= room + held[-1]]
            if pairs:
                _, a, b = max(pairs)
                rest.remove(a)
                rest.remove(b)
                rest.append(held.pop())
                held += [a, b]
        out.append(sorted(held))
        left = sorted(rest, reverse=True)
    return out


def test_equals_one_sequence_at_a_time():
    pick = random.Random(2)
    for window, longest in ((10, 10), (30, 12), (100, 60), (100, 100)):
        for n in (0, 1, 2, 25, 150):
            lengths = [pick.randint(max(1, longest // 5 if n % 2 else 1), longest) for _ in range(n)]
            found = [sorted(filling.elements()) for filling, times in two_fit.best_two_fit(np.array(lengths, int), window) for _ in range(times)]
            assert found == one_at_a_time(lengths, window)


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], two_fit.TOKENIZER_FILE)
    pick = random.Random(3)
    letters = "ab éß\n\t 12.,'s…中ｱ🙂‍\x00\x85"
    texts = [None, "", " ", "It's <|endoftext|> here", "word " * 5000, "x" * 30_000, " " * 3000] + [
        "".join(pick.choices(letters, k=pick.randint(1, 400))) for _ in range(300)]
    docs = [(i, text, 7) for i, text in enumerate(texts)] + [(None, "No id", 7), (8, texts[8], 7)]
    found = two_fit.pack_tightly(spark.createDataFrame(docs, "doc_id long, text string, piece int"), path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces = []
    for key, text, _ in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        starts = [0, *range(len(ids) % 256 or 256, len(ids), 256)]
        pieces += [(key, n, a, len(p := ids[a:b]), zlib.crc32(p.tobytes())) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(pieces, key=str)
    ends = {}
    for row in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.01 * sum(p[3] for p in pieces) / 256 + 1
    assert two_fit.pack_tightly(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
