"""The corpus pipeline, stage by stage."""

import os

import corpus_pipeline
from permitmap.llm.texts import load


def test_stages(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = load(spark, location, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, location)
        assert kept.columns == docs.columns
        assert 0.6 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, location)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "permit", "gauge"))
    rows = [(1, one), (5, one), (5, two), (5, three), (5, three), (7, two), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (5, two), (5, three), (None, one), (None, one)], key=str)
