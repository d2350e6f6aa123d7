"""Archives by an exact round trip, vectors against all pairs."""

import hashlib

import numpy as np

from permitmap.llm import embeddings, hnsw, warc


def test_archives_return_every_page(spark, tmp_path):
    html = ["x" * 2000, "x" * 2000, "short", "short", None, "", "ü" * 999, "y\r\n\r\n" * 500, "x" * 2000]
    rows = [(i, f"http://example.org/ü {i}\r\n" if i else None, h, "clash") for i, h in enumerate(html)] + [(None, None, "x" * 2000, "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, _, h, _ in rows:
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {0: 8, 1: 8}
    one = warc.read_records(index.where("page_id = 7"), str(tmp_path)).collect()
    assert [r.page_id for r in one] == [7]
    assert warc.write_archives(pages.limit(0), str(tmp_path)).count() == 0


def test_pages_that_share_an_id_are_archived_one_by_one(spark, tmp_path):
    html = {(1, "a" * 2000), (1, "b" * 2000), (1, None), (5, "a" * 2000)}
    pages = spark.createDataFrame([(i, None, h) for i, h in html] + [(1, None, "b" * 2000)], "page_id long, url string, html string")
    got = warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got if r.record_type == "revisit") == [(1, 2000, "revisit", 5)]
    assert sorted((r.page_id, r.payload_bytes) for r in got) == [(1, 0), (1, 2000), (1, 2000), (1, 2000), (5, 2000)]
    for refers_to in (None, 3):
        head = warc.record(7, "http://example.org/", b"x", "d", refers_to, "2024-01-01T00:00:00Z").partition(b"\r\n\r\n")[0].decode()
        names = [line.partition(":")[0] for line in head.split("\r\n")]
        assert names[0] == "WARC/1.1" and {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= set(names)


def test_neighbouring_records_are_read_together():
    assert list(warc.ranges([(0, 10), (10, 5), (10**6, 3)])) == [[(0, 10), (10, 5)], [(10**6, 3)]]


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 16))
    vectors = np.vstack([centres, centres[:10].repeat(30, 0) + 0.05 * random.standard_normal((300, 16)), random.standard_normal((900, 16)), centres[:5], 1e30 * centres[5:6]])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    unit = embeddings.unit(vectors)
    near = unit @ unit.T >= 0.9
    links = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    assert np.mean([got[i].component_id == label[i] for i in range(len(vectors))]) > 0.99
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert [got[5000 + i].n_links for i in range(8)] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_of_two_lengths_in_small_batches(spark):
    rows = [(2 * i + size - 2, [1.0, i / 1000] + [0.0] * (size - 2)) for i in range(60) for size in (2, 3)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(i, 59, i % 2) for i in range(120)]


def test_graph_search_recall():
    random = np.random.default_rng(1)
    vectors = embeddings.unit(random.standard_normal((2000, 24)))
    index = hnsw.Index(vectors)
    _, rows = index.search(vectors[:200].astype(np.float32), 32)
    assert np.mean([i in r for i, r in enumerate(rows)]) > 0.99
    best = np.argsort(-vectors[:200] @ vectors.T, 1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(best, rows, strict=True)]) > 0.9


def test_one_crowded_cluster(spark):
    random = np.random.default_rng(3)
    vectors = np.ones(32) + 0.1 * random.standard_normal((12_000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = embeddings.near_vectors(rows).agg({"n_links": "min", "component_id": "max"}).first()
    assert sorted(got) == [0, 11_999]
