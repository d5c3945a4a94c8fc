"""Logistic regression model that predicts unpaid orders from features known at order time.

All features are low-cardinality, so a single aggregation reduces the orders to a small set of
weighted samples, and the optimiser iterates only over those.
"""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.food.statuses import PAID
from tallyhouse.session import materialise
from tallyhouse.sources.namespace import Namespace

_MODEL = "unpaid_risk_model"
_NUM_HASHED_FEATURES = 1024
_COST_BINS_PER_LOG_UNIT = 4


def with_unpaid_label(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add an ``unpaid`` column that is true if the order has no paid status."""
    paid = (
        statuses.filter(F.col("status_id") == PAID)
        .select("order_id", "status_id")
        .distinct()
    )
    unpaid = F.col("status_id").isNull().alias("unpaid")
    return orders.join(paid, "order_id", "left").select(*orders.columns, unpaid)


def fit(orders: DataFrame) -> PipelineModel:
    """Train the model on orders labelled by ``with_unpaid_label``."""
    features = _feature_columns()
    weighted_samples = (
        orders.withColumns(features)
        .groupBy(*features, F.col("unpaid").cast("bigint").alias("label"))
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions(
            *features, "label"
        )  # Fixed summation order for a reproducible fit
    )
    # Laplace smoothing: one pseudo-count per class keeps the fit defined if a class is missing.
    prior = (
        orders.sparkSession.range(0, 2, 1, 1)
        .toDF("label")
        .withColumn("weight", F.lit(1))
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4)
    training_data = materialise(
        weighted_samples.unionByName(prior, allowMissingColumns=True)
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def save_model(namespace: Namespace, model: PipelineModel) -> None:
    """Save the model to a new directory, then publish it as the namespace's current model."""
    model_dir = f"{_MODEL}/{uuid.uuid4().hex}"
    model.save(f"{namespace.root}/{model_dir}")
    namespace.publish(marks={_MODEL: model_dir})


def load_model(namespace: Namespace) -> PipelineModel:
    """Load the namespace's current model."""
    return PipelineModel.load(f"{namespace.root}/{namespace.marks[_MODEL]}")


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``risk``, the estimated probability that the order stays unpaid."""
    scored = model.transform(orders.withColumns(_feature_columns()))
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("risk")
    )


def _feature_columns() -> dict[str, Column]:
    cost = F.coalesce("final_cost", "total_cost")
    log_cost = F.round(F.log(cost) * _COST_BINS_PER_LOG_UNIT) / _COST_BINS_PER_LOG_UNIT
    return {
        "device": F.lower("device_type"),
        "part_of_day": F.floor(F.hour("order_dt") / 3).cast("string"),
        "has_discount": F.coalesce(F.col("discount") > 0, F.lit(False)),
        "has_cost": log_cost.isNotNull(),
        "log_cost": log_cost,
    }
