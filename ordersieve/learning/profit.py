"""Predict the profit of an order line.

Profit scales with sales, so the model is a linear regression of the margin (profit / sales)
on discount, quantity and the product's categories.
"""

import sys
import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sign,
    when,
)

from ordersieve.functions.values import non_empty_or_default, finite_or_null, is_finite
from ordersieve.operators.dedup import get_current_rows
from ordersieve.schema import LINE_ID
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

_CATEGORICAL_COLUMNS = ["category", "sub_category"]
_INPUT_COLUMNS = ["sales", "quantity", "discount", *_CATEGORICAL_COLUMNS]
_FEATURE_COLUMNS = ["slots", "discount", "discount_squared", "log_quantity"]

# Feature hashing handles unseen categories and keeps the model size fixed.
_NUM_HASH_FEATURES = 256

# A profit or loss above the line's sales is nearly always a data entry error, so down-weight it.
_OUTLIER_WEIGHT = 1e-6


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline; requires at least one order line with finite ``sales`` and ``profit``."""
    profit, sales = col("profit"), col("sales")
    is_plausible = F.abs(profit) < sales
    labelled_df = _with_features(train_df).withColumns(
        {
            "margin": when(is_plausible, profit / sales).otherwise(sign(profit)),
            "weight": when(is_plausible, 1.0).otherwise(_OUTLIER_WEIGHT),
        }
    )
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_COLUMNS,
            outputCol="slots",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LinearRegression(
            labelCol="margin", weightCol="weight", regParam=1e-4, solver="normal"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a finite ``predicted_profit`` to order lines with finite sales."""
    max_float = lit(sys.float_info.max)
    profit = greatest(least(col("prediction") * col("sales"), max_float), -max_float)
    scored_df = model.transform(_with_features(df))
    return scored_df.select(*df.columns, profit.alias("predicted_profit"))


def evaluate(predictions_df: DataFrame) -> dict:
    """Return the number of labelled predictions and their approximate median absolute error."""
    abs_error = F.abs(col("profit") - col("predicted_profit"))
    median_error = percentile_approx(abs_error, 0.5, accuracy=500)
    metrics = count("profit").alias("held_out_rows"), median_error.alias(
        "median_absolute_error"
    )
    return predictions_df.agg(*metrics).first().asDict()


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new model version, updating ``latest.json`` only after the save succeeds."""
    name = f"pipeline-{uuid.uuid4().hex}"
    model.save(f"{model_dir}/{name}")
    Storage(spark).write_json(f"{model_dir}/latest.json", {"pipeline": name})


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently saved model."""
    latest = Storage(spark).read_json(f"{model_dir}/latest.json")
    return PipelineModel.load(f"{model_dir}/{latest['pipeline']}")


def train_profit_model(
    valid_df: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Train on labelled current rows ordered before ``train_before`` and predict the rest.

    Saves the model for ``load_model``, and its error on the held-out rows as ``evaluation.json``.
    If there are no training rows, no model is saved and the predictions are null.
    """
    current_df = get_current_rows(valid_df, [*_INPUT_COLUMNS, "profit"]).where(
        is_finite("sales")
    )
    is_train = (col("order_date") < train_before) & col("profit").isNotNull()
    dataset_df, row_counts = checkpoint_with_metrics(
        current_df.select(
            *LINE_ID,
            "order_date",
            *_INPUT_COLUMNS,
            finite_or_null("profit").alias("profit"),
        ),
        training_rows=count_if(is_train),
    )
    if row_counts["training_rows"]:
        model = fit(dataset_df.where(is_train))
        save_model(valid_df.sparkSession, model, model_dir)
        scored_df = predict(model, dataset_df.where(~is_train))
    else:
        scored_df = dataset_df.withColumn("predicted_profit", lit(None).cast("double"))

    predictions_df = checkpoint(
        scored_df.select(*LINE_ID, "profit", "predicted_profit")
    )
    metrics = {**row_counts, **evaluate(predictions_df)}
    Storage(valid_df.sparkSession).write_json(f"{model_dir}/evaluation.json", metrics)
    return predictions_df


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **{name: non_empty_or_default(name) for name in _CATEGORICAL_COLUMNS},
            "discount_squared": col("discount") ** 2,
            "log_quantity": log("quantity"),
        }
    )
