"""Rank input files by anomaly score, using robust z-scores of per-file features.

The baseline is each feature's median over all files, with a spread derived from the interquartile
range, so outliers do not distort it. The spread also includes sampling variance, which allows
for the noise in features averaged over few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from ordersieve.functions.values import finite_or_null
from ordersieve.operators.counts import count_judged
from ordersieve.operators.ordered import number_rows
from ordersieve.storage import Storage
from ordersieve.workspace import checkpoint

FILE_FEATURES = ("size", "rejections", "duplicates", "sales", "quantity", "discount")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Lower bound on a feature's spread, which applies even if most files have the same value.
_MIN_SPREAD = 0.02


def extract_file_features(validated_df: DataFrame) -> DataFrame:
    """Compute each feature's ``value``, sample size (``rows``) and ``variance`` per file.

    Size, sales and quantity are log-transformed.
    """
    is_valid = col("is_valid")
    row_features = {
        "rejections": (~is_valid).cast("double"),
        "sales": when(is_valid, log1p(finite_or_null("sales"))),
        "quantity": when(is_valid, log("quantity")),
        "discount": when(is_valid, col("discount")),
    }
    row_count = count("*")
    mean_features = [
        _feature_struct(avg(value), count(value), var_samp(value)).alias(name)
        for name, value in row_features.items()
    ]
    size_feature = _feature_struct(log(row_count), row_count, lit(0.0)).alias("size")

    valid_count = col("valid_rows_before_dedup")
    duplicate_rate = try_divide(
        valid_count - col("final_rows_after_cleaning"), valid_count
    )
    duplicate_stats_df = count_judged(validated_df).select(
        col("input_file").alias("source_file"),
        _feature_struct(
            duplicate_rate, valid_count, duplicate_rate * (1 - duplicate_rate)
        ).alias("duplicates"),
    )
    return (
        validated_df.groupBy("source_file")
        .agg(size_feature, *mean_features)
        .join(duplicate_stats_df, "source_file")
    )


def fit(features_df: DataFrame) -> dict[str, dict[str, float]]:
    """Estimate each feature's ``centre``, between-file ``spread`` and within-file ``variance``."""

    def compute_baseline(feature: Column) -> Column:
        quartiles = percentile_approx(feature["value"], [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return struct(
            coalesce(quartiles[1], lit(0.0)).alias("centre"),
            greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
            coalesce(avg(feature["variance"]), lit(0.0)).alias("variance"),
        )

    baselines_df = features_df.agg(
        *[compute_baseline(col(name)).alias(name) for name in FILE_FEATURES]
    )
    return baselines_df.first().asDict(recursive=True)


def score(model: dict[str, dict[str, float]], features_df: DataFrame) -> DataFrame:
    """Return each file's z-scores, their combined ``score`` and the top contributing feature."""
    z_scores = {}
    for name, baseline in model.items():
        feature = col(name)
        sampling_variance = baseline["variance"] / greatest(feature["rows"], lit(1))
        z_score = (feature["value"] - baseline["centre"]) / sqrt(
            baseline["spread"] ** 2 + sampling_variance
        )
        z_scores[name] = coalesce(z_score, lit(0.0))
    contributions = [
        struct(F.abs(z).alias("by"), lit(name).alias("trait"))
        for name, z in z_scores.items()
    ]
    return features_df.select(
        "source_file",
        sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        greatest(*contributions)["trait"].alias("main_reason"),
        col("size.rows").alias("raw_rows"),
        col("rejections.value").alias("invalid_share"),
        coalesce("duplicates.value", lit(0.0)).alias("repeat_share"),
        *[z.alias(f"{name}_deviation") for name, z in z_scores.items()],
    )


def rank_files_by_anomaly(validated_df: DataFrame, model_dir: str) -> DataFrame:
    """Return all files with their ``rank`` (1 is the most anomalous) and save the model as JSON."""
    features_df = checkpoint(extract_file_features(validated_df))
    model = fit(features_df)
    Storage(validated_df.sparkSession).write_json(
        f"{model_dir}/normal_delivery.json", model
    )
    scored_df = score(model, features_df)
    ranked_df = number_rows(
        scored_df.withColumn("calm", -col("score")), [], ["calm", "source_file"]
    )
    return ranked_df.select(col("position").alias("rank"), *scored_df.columns)


def _feature_struct(value: Column, row_count: Column, variance: Column) -> Column:
    return struct(
        value.alias("value"), row_count.alias("rows"), variance.alias("variance")
    )
