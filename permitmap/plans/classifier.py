"""Learn a station's coordinate format from its ordinate values.

Stations that routing locates are labelled by their route (DD, DMS or UTM). A
decision tree (Spark ML, trained on the executors) learns the format from the
two raw ordinates, and the per-format value ranges seen in training bound what
the model may claim: a station whose values fall outside the learned range of
every format is predicted ``Invalid``. The model is applied to stations whose
format is missing but whose ordinates are both present.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.plans.coordinates import route_stations
from permitmap.sources.tables import Sources, load_sources

LABELS = (C.DD, C.DMS, C.UTM)
FEATURES = ["long_no", "lat_no"]


@dataclass
class FormatModel:
    pipeline: PipelineModel
    ranges: dict[str, tuple[float, float, float, float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (DD, DMS, UTM or Invalid) and ``confidence``."""
        scored = self.pipeline.transform(df.where(F.col("long_no").isNotNull() & F.col("lat_no").isNotNull()))
        scored = scored.withColumn("__p", vector_to_array("probability"))
        label = F.element_at(F.array(*[F.lit(v) for v in LABELS]), F.col("prediction").cast("int") + 1)
        inside = None
        for fmt, (x0, x1, y0, y1) in self.ranges.items():
            cond = (label == fmt) & F.col("long_no").between(x0, x1) & F.col("lat_no").between(y0, y1)
            inside = cond if inside is None else inside | cond
        inside = inside if inside is not None else F.lit(False)
        return scored.withColumns({
            "predicted": F.when(inside, label).otherwise(F.lit("Invalid")),
            "confidence": F.when(inside, F.array_max("__p")).otherwise(F.lit(1.0)),
        }).drop("__p", "features", "rawPrediction", "probability", "prediction")


def training_rows(src: Sources) -> DataFrame:
    """Located stations with their route as label index."""
    routed = route_stations(src).where(F.col("route").isNotNull())
    idx = F.expr("CASE route WHEN 'DD' THEN 0.0 WHEN 'DMS' THEN 1.0 ELSE 2.0 END")
    return routed.select("stn_id", *FEATURES, "route", idx.alias("label"))


def train_format_model(train: DataFrame, max_depth: int = 6, seed: int = 7) -> FormatModel:
    """Fit the tree and record each format's learned value range."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                  maxBins=64, seed=seed)
    pipeline = Pipeline(stages=[assembler, tree]).fit(train)
    # one row per format: a fixed-size result
    rows = train.groupBy("route").agg(
        F.min("long_no"), F.max("long_no"), F.min("lat_no"), F.max("lat_no")).collect()
    ranges = {r[0]: (r[1], r[2], r[3], r[4]) for r in rows}
    return FormatModel(pipeline, ranges)


def held_out_accuracy(train: DataFrame, fraction: float = 0.2, seed: int = 11) -> float:
    """Accuracy on a held-out share of the labelled stations."""
    fit, test = train.randomSplit([1.0 - fraction, fraction], seed)
    model = train_format_model(fit)
    scored = model.predict(test)
    agg = scored.agg(F.avg((F.col("predicted") == F.col("route")).cast("double"))).first()[0]
    return float(agg or 0.0)


def build_format_predictions(src: Sources) -> DataFrame:
    model = train_format_model(training_rows(src))
    labelled = src.codebook().decode(src["stn"].select("stn_id", "long_no", "lat_no", "crdnt_cd"),
                                     labels={"crdnt_cd": "format_label"})
    targets = labelled.where(F.col("format_label").isNull())
    return model.predict(targets).select("stn_id", "predicted", "confidence")


def coordinate_format_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict the coordinate format of stations whose format is missing."""
    return build_format_predictions(load_sources(spark, location))
