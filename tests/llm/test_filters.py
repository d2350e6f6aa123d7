"""The interaction of filters, compared with running them in every order. All texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from permitmap.llm.filters import audit_filters, set_bits


def one_by_one(docs, labels):
    """Every order of the filters, document by document."""
    fails = []
    for key, source, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = key is not None and any(k is not None and k < key and (t or "") == text for k, _, t, _ in docs)
        fails.append((source or "", key, {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), copy)) if bad}))
    good, toxic = ({r[0] for r in labels if r[i] == 1 and r[0] is not None} for i in (1, 2))
    rows, total = {}, Counter()
    for part in {f[0] for f in fails}:
        own = [f[1:] for f in fails if f[0] == part]
        for order in permutations("ABCDE"):
            left, gone = own, 0
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                failing = sum(name in x[1] for x in own)
                rows[part, "".join(order), step] = (len(left), len(out), failing - len(out), sum(x[1] == {name} for x in own),
                                                    sum(x[0] in good for x in out), sum(x[0] in toxic for x in out))
                total[part, name] += len(out)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_equals_running_every_order(spark):
    pick = random.Random(4)
    texts = [None, "", "#", "A", "word " * 300, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)),
             " ".join(f"w{i}\x85é" for i in range(250)), " ".join(f"w{i // 2}\x0b" for i in range(400)), " ".join(f"W{i}" for i in range(300)),
             " ".join(f"{i} | x{i}" for i in range(300)), "word Word " * 200]
    docs = [(None if i % 17 == 3 else i // 2 * 2 if i % 11 == 0 else i, pick.choice(["news", "web", "", None]), pick.choice(texts), "x") for i in range(300)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 320, 2)] + [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    made = spark.createDataFrame(docs, "doc_id long, source string, text string, failed string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(made, marks).collect()}
    assert found == one_by_one(docs, labels)
    assert audit_filters(made.limit(0), marks).count() == 0


def test_bits_are_counted_at_every_position():
    for n in (0, 1, 2, 3, 4, 100, 12_345):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert set_bits(words).tolist() == [(words >> np.uint32(i) & 1).sum() for i in range(32)]
