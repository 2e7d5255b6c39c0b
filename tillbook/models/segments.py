"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import DEFAULT_SEED
from tillbook.models.training import (
    feature_vector,
    model_path,
    report_quality,
    save_model,
)
from tillbook.sources.scratch import materialize_with_metrics
from tillbook.sources.store import Store

# Log-transform the features so that a few very large accounts do not form their own clusters.
FEATURES = [
    f"log1p(greatest({name}, 0))" for name in ("recency_days", "frequency", "monetary")
]


def train_segment_model(
    store: Store, rfm: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster `rfm_measures` with k-means, save the model, and add each customer's `segment`."""
    rfm, metrics = materialize_with_metrics(rfm, "measures", customers=F.count("*"))
    if not metrics["customers"]:
        return rfm.withColumn("segment", F.lit(0))
    scaler = StandardScaler(inputCol="features", outputCol="position", withMean=True)
    # The block solver fails if there are fewer distinct customers than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    k_means.setFeaturesCol("position").setPredictionCol("segment")
    model = Pipeline(stages=[scaler, k_means]).fit(_with_features(rfm))
    with store.publish() as draft:
        save_model(draft, model)
        mean_squared_distance = (
            model.stages[-1].summary.trainingCost / metrics["customers"]
        )
        report_quality(
            draft, {**metrics, "mean_squared_distance": mean_squared_distance}
        )
    return _predict_segments(model, rfm)


def assign_segments(store: Store, rfm: DataFrame) -> DataFrame:
    """Assign a `segment` to new customers using the model saved by `train_segment_model`."""
    return _predict_segments(PipelineModel.load(model_path(store.latest())), rfm)


def _with_features(rfm: DataFrame) -> DataFrame:
    return rfm.withColumn("features", feature_vector(FEATURES))


def _predict_segments(model: PipelineModel, rfm: DataFrame) -> DataFrame:
    return model.transform(_with_features(rfm)).drop("features", "position")
