"""Data quality gate that publishes only files whose invalid-row ratio is within a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from ordersieve.operators.dedup import clean_rows
from ordersieve.operators.skew import skew_aware_join
from ordersieve.operators.validation import flag_valid, valid_rows
from ordersieve.session import run_in_parallel
from ordersieve.sinks.datasets import save_table
from ordersieve.workspace import checkpoint


def evaluate_quality_gate(raw_df: DataFrame, max_invalid_share: float) -> DataFrame:
    """Return each file's invalid-row ratio and its ``decision``: ``held`` or ``published``."""
    counts_df = (
        flag_valid(raw_df)
        .groupBy("source_file")
        .agg(
            count("*").alias("raw_rows"),
            count_if(~col("is_valid")).alias("invalid_rows"),
        )
    )
    invalid_share = col("invalid_rows") / col("raw_rows")
    decision = when(invalid_share > max_invalid_share, "held").otherwise("published")
    return counts_df.withColumns({"invalid_share": invalid_share, "decision": decision})


def apply_quality_gate(
    raw_df: DataFrame, output_dir: str, max_invalid_share: float = 0.25
) -> DataFrame:
    """Write the ``published`` and ``held`` tables and return per-file row counts for each.

    A file above the threshold is quarantined entirely in ``held``. For other files, clean rows are
    published and invalid rows are quarantined. Quarantined rows keep their raw text so they can be
    corrected and resubmitted.
    """
    spark = raw_df.sparkSession
    decisions_df = checkpoint(evaluate_quality_gate(raw_df, max_invalid_share))
    held_files_df = decisions_df.where(col("decision") == "held").select(
        "source_file", "decision"
    )
    flagged_df = skew_aware_join(raw_df, held_files_df, ["source_file"], "left")
    is_held = col("decision").isNotNull()
    published_df = clean_rows(
        valid_rows(flagged_df.where(~is_held).select(*raw_df.columns))
    )
    held_df = (
        flag_valid(flagged_df).where(is_held | ~col("is_valid")).select(*raw_df.columns)
    )

    def save_and_count(table_name: str, df: DataFrame) -> DataFrame:
        saved_df = save_table(df, f"{output_dir}/{table_name}")
        return saved_df.groupBy("source_file").agg(
            count("*").alias(f"{table_name}_rows")
        )

    published_counts_df, held_counts_df = run_in_parallel(
        spark,
        lambda: save_and_count("published", published_df),
        lambda: save_and_count("held", held_df),
    )
    return (
        decisions_df.join(published_counts_df, "source_file", "left")
        .join(held_counts_df, "source_file", "left")
        .fillna(0)
    )
