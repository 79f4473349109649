"""Plans for training models on a data directory and scoring its data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordersieve.learning.abnormal_files import rank_files_by_anomaly
from ordersieve.learning.category import train_category_model
from ordersieve.learning.header_mapping import propose_mappings
from ordersieve.learning.profit import train_profit_model
from ordersieve.operators.layouts import conform_by_mapping
from ordersieve.operators.validation import validate_rows, valid_rows
from ordersieve.sources.folder import read_input_text
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir

# Default train/test cutoff: orders on or after this date are held out for evaluation.
TRAIN_BEFORE = date(2026, 3, 1)


def learn_missing_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict categories from product names to impute missing values and flag suspect ones."""
    valid_df = valid_rows(read_table(spark, data_dir, "order_rows"))
    return train_category_model(
        valid_df, train_before, _model_dir(spark, output_dir, "category")
    )


def learn_missing_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict order line profit to impute missing or unparseable values."""
    valid_df = valid_rows(read_table(spark, data_dir, "order_rows"))
    return train_profit_model(
        valid_df, train_before, _model_dir(spark, output_dir, "profit")
    )


def learn_abnormal_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank files by anomaly score, based on size, rejected rows, duplicates and amounts."""
    validated_df = validate_rows(read_table(spark, data_dir, "order_rows"))
    return rank_files_by_anomaly(
        validated_df, _model_dir(spark, output_dir, "abnormal_files")
    )


def learn_header_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose an order field for each column in files with an unrecognized header."""
    lines_df, files_df = read_input_text(spark, data_dir)
    return propose_mappings(
        lines_df, files_df, _model_dir(spark, output_dir, "header_mapping")
    )


def recover_foreign_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid orders from files with unrecognized headers using the learned mapping."""
    proposals_df = learn_header_mapping(spark, data_dir, output_dir)
    mapping_df = proposals_df.withColumnRenamed("proposed_field", "field")
    return valid_rows(
        conform_by_mapping(read_table(spark, data_dir, "csv_lines"), mapping_df)
    )


def _model_dir(spark: SparkSession, output_dir: str | None, model_name: str) -> str:
    return f"{output_dir or new_work_dir(spark, 'model')}/models/{model_name}"
