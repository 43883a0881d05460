"""Attack-traffic classifier over flow features (MLlib random forest)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.models import hash_split, split_metrics

FLOW_NUMERIC = ["src_port", "dst_port", "duration_ms", "src2dst_packets", "src2dst_bytes", "dst2src_packets",
                "dst2src_bytes", "min_length", "max_length", "mean_length", "mean_gap_ms", "syn_frames"]
FLOW_KEY = ["capture_id", "transport", "src_ip", "src_port", "dst_ip", "dst_port", "first_ts"]


def traffic_pipeline(trees: int = 100, seed: int = 11) -> Pipeline:
    """Imputation and encoding are pipeline stages, so they are fitted on the training flows only."""
    filled = [c + "_f" for c in FLOW_NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=FLOW_NUMERIC, outputCols=filled, strategy="median"),
        StringIndexer(inputCol="transport", outputCol="transport_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=filled + ["transport_ix"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, seed=seed),
    ])


def train_traffic_classifier(spark: SparkSession, flows: DataFrame, model_path: str,
                             test_fraction: float = 0.25) -> DataFrame:
    data = flows.select(*[F.col(c).cast("double").alias(c) if c in FLOW_NUMERIC else F.col(c)
                          for c in set(FLOW_NUMERIC + FLOW_KEY + ["capture_label"])])
    data = data.withColumn("label", (F.col("capture_label") == "attack").cast("double"))
    data = hash_split(data, [F.col(c).cast("string") for c in FLOW_KEY], test_fraction, seed=29).persist()
    train = data.where(F.col("split") == "train")
    model = traffic_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(data)
    out = split_metrics(scored, "split", "label", "prediction", positive=1.0)
    return out
