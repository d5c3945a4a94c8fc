"""Baseline regression that predicts a sale price from the car model, sale date and discount.

The log of the pre-discount price is fitted with an intercept (``level``) per car model and a shared
time trend. The regression has a closed-form solution in per-model sums, so training takes a single
pass. Unseen models fall back to their brand's mean intercept, and unseen brands to the global one.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise
from tallyhouse.sources.namespace import Table

# A null model marks a brand rollup row, and a null brand marks the global row.
PRICE_MODEL = Table(
    "price_model", "brand string, model string, level double, trend double"
)

_TREND_ORIGIN = date(2020, 1, 1)
# Ridge penalty that shrinks the trend toward zero when sale dates have little variance.
_TREND_PENALTY = 1.0
# Round the coefficients so that they do not depend on floating-point summation order.
_ROUNDING_DIGITS = 7
_LOWEST_PRICE, _HIGHEST_PRICE = 0.01, 1e9


def prepare_model_input(raw: DataFrame) -> DataFrame:
    """Filter to records valid for training or prediction, and drop the buyer columns."""
    has_valid_pricing = (F.col("price") > 0) & F.col("discount").between(0, 99)
    return (
        raw.drop("person", "phone")
        .dropna(subset=["auto", "sale_date"])
        .filter(has_valid_pricing)
    )


def fit(sales: DataFrame) -> DataFrame:
    """Fit the model on the output of ``prepare_model_input`` and return ``PRICE_MODEL`` rows."""
    features = _build_features(sales).withColumn(
        "log_price", F.log("price") - _log_share_paid()
    )
    stats = materialise(
        features.groupBy("brand", "model").agg(
            F.count("*").alias("sales"),
            F.sum("log_price").alias("log_price"),
            F.sum("years").alias("years"),
            F.regr_sxy("log_price", "years").alias("co_spread"),
            F.regr_sxx("log_price", "years").alias("spread"),
        )
    )
    slope = F.sum("co_spread") / (F.sum("spread") + _TREND_PENALTY)
    trend = stats.select(F.round(slope, _ROUNDING_DIGITS)).first()[0] or 0.0
    intercept = F.round(
        (F.sum("log_price") - trend * F.sum("years")) / F.sum("sales"), _ROUNDING_DIGITS
    )
    return stats.rollup("brand", "model").agg(
        intercept.alias("level"), F.lit(trend).alias("trend")
    )


def predict(model: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a positive ``predicted_price`` to ``prepare_model_input`` rows, ignoring ``price``."""
    has_brand = F.col("brand").isNotNull()
    has_model = F.col("model").isNotNull()
    model_intercepts = model.filter(has_model).select(
        "brand", "model", F.col("level").alias("model_level")
    )
    brand_intercept_col = F.col("level").alias("brand_level")
    brand_intercepts = model.filter(has_brand & ~has_model).select(
        "brand", brand_intercept_col
    )
    global_params = model.filter(~has_brand).first() or {"level": 0.0, "trend": 0.0}

    features = lookup(_build_features(sales), brand_intercepts, "brand", "left")
    features = lookup(features, model_intercepts, ["brand", "model"], "left")
    intercept = F.coalesce("model_level", "brand_level", F.lit(global_params["level"]))
    log_price = intercept + global_params["trend"] * F.col("years") + _log_share_paid()
    log_min = F.lit(math.log(_LOWEST_PRICE))
    log_max = F.lit(math.log(_HIGHEST_PRICE))
    price = F.exp(F.least(F.greatest(log_price, log_min), log_max))
    return features.select(*sales.columns, price.alias("predicted_price"))


def _build_features(sales: DataFrame) -> DataFrame:
    """Add feature columns, normalising case and spacing so name variants map to the same model."""
    model_name = F.trim(
        F.regexp_replace(F.lower(F.substring_index("auto", ",", 1)), " +", " ")
    )
    years = F.datediff("sale_date", F.lit(_TREND_ORIGIN)) / 365.25
    return sales.withColumns({"model": model_name, "years": years}).withColumn(
        "brand", F.substring_index("model", " ", 1)
    )


def _log_share_paid() -> Column:
    return F.log1p(-F.col("discount") / 100)
