"""Predict a product's category from its name by weighted token voting.

Each token (every word, plus the full name) votes for its most frequent category, weighted by its
class purity. The model is a table with one row per token, so neither the vocabulary nor the set
of categories has to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from ordersieve.functions.values import non_empty_or_default, most_frequent
from ordersieve.operators.dedup import get_current_rows
from ordersieve.operators.skew import skew_aware_join
from ordersieve.schema import LINE_ID
from ordersieve.sinks.datasets import save_table
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

# Votes are scaled to integers so that their sums do not depend on summation order.
_VOTE_SCALE = 1_000_000


def fit(train_df: DataFrame) -> DataFrame:
    """Learn each ``token``'s ``choice`` and ``vote`` from ``product_name`` and ``category``."""
    token_counts_df = (
        train_df.groupBy("product_name", "category")
        .count()
        .withColumn("token", explode(_name_tokens()))
        .groupBy("token", "category")
        .agg(F.sum("count").alias("rows"))
    )
    # Smooth the denominator so that a token seen only once does not get full confidence.
    purity = F.max("rows") / (F.sum("rows") + 1)
    return token_counts_df.groupBy("token").agg(
        most_frequent("category", "rows").alias("choice"),
        ceil(_VOTE_SCALE * purity**3).alias("vote"),
    )


def predict(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to order lines, scoring each distinct product name once."""
    tokens_df = (
        df.select("product_name")
        .distinct()
        .withColumn("token", explode(_name_tokens()))
    )
    name_categories_df = (
        skew_aware_join(
            tokens_df, model_df, ["token"], spread_by=F.hash("product_name")
        )
        .groupBy("product_name", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_name")
        .agg(most_frequent("choice", "votes").alias("predicted_category"))
    )
    predictions_df = skew_aware_join(df, name_categories_df, ["product_name"], "left")
    return predictions_df.select(*df.columns, "predicted_category")


def train_category_model(
    valid_df: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Train on labelled current rows ordered before ``train_before`` and predict the rest.

    Rows without a product name are excluded. Saves the model as a table and its accuracy on the
    held-out rows as ``evaluation.json``.
    """
    spark = valid_df.sparkSession
    normalised_cols = [
        non_empty_or_default(name).alias(name) for name in ("product_name", "category")
    ]
    dataset_df = checkpoint(
        get_current_rows(valid_df, ["product_name", "category"])
        .select(*LINE_ID, *normalised_cols, "order_date")
        .dropna(subset="product_name")
    )
    is_train = (col("order_date") < train_before) & col("category").isNotNull()

    model_df = save_table(fit(dataset_df.where(is_train)), f"{model_dir}/words")
    predictions_df, metrics = checkpoint_with_metrics(
        predict(model_df, dataset_df.where(~is_train).drop("order_date")),
        held_out_rows=count("category"),
        accuracy=avg((col("category") == col("predicted_category")).cast("int")),
    )
    Storage(spark).write_json(f"{model_dir}/evaluation.json", metrics)
    return predictions_df


def _name_tokens() -> Column:
    # Every name includes the empty token, which acts as a prior for the majority category.
    name = lower("product_name")
    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(words, array(concat(lit("="), name), lit("")))
