"""The learned format classifier: held-out accuracy and agreement with the
envelope rule on stations whose format is missing."""

from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.plans import classifier as K
from permitmap.sources.tables import load_sources


def test_classifier_quality(spark, sf001):
    src = load_sources(spark, sf001)
    assert K.held_out_accuracy(K.training_rows(src)) >= 0.95
    pred = K.build_format_predictions(src)
    joined = pred.join(src["stn"].select("stn_id", "long_no", "lat_no"), "stn_id")
    agree = joined.agg(F.avg((F.col("predicted") == C.infer_format("long_no", "lat_no")).cast("double"))).first()[0]
    assert agree >= 0.90
    assert pred.where("confidence < 0 OR confidence > 1").count() == 0
