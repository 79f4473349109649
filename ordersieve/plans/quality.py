"""Plans for validating, profiling, quarantining and repairing order rows."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.gate import apply_quality_gate
from ordersieve.operators.plausibility import (
    check_functional_dependencies,
    find_conversion_losses,
    find_inconsistent_orders,
    find_price_outliers,
)
from ordersieve.operators.profiling import profile_columns, sample_for_audit
from ordersieve.operators.rejects import (
    count_rule_failures,
    explain_rejects,
    repair_rejects,
    summarise_unparseable_formats,
)
from ordersieve.operators.spellings import find_truncated_postal_codes
from ordersieve.operators.validation import invalid_rows, valid_rows
from ordersieve.schema import ORDER_FIELDS
from ordersieve.sinks.datasets import read_dataset, write_dataset
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir


def valid_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed order rows that pass all validation rules, without deduplicating."""
    return valid_rows(read_table(spark, data_dir, "order_rows").drop("arrived_at"))


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows that fail validation to the invalid dataset, and read it back."""
    path = f"{output_dir or new_work_dir(spark, 'quarantine')}/invalid_rows"
    raw_df = read_table(spark, data_dir, "order_rows")
    rejected_df = invalid_rows(raw_df).select(*ORDER_FIELDS, "source_file")
    write_dataset(rejected_df, path)
    return read_dataset(spark, path, rejected_df.schema)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason and raw value for each failing field of each rejected row."""
    return explain_rejects(read_table(spark, data_dir, "order_rows"))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, and those that fail only that rule."""
    return count_rule_failures(read_table(spark, data_dir, "order_rows"))


def unreadable_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the format patterns of unparseable dates and numbers."""
    return summarise_unparseable_formats(read_table(spark, data_dir, "order_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding, cardinality and length of each raw order field."""
    return profile_columns(read_table(spark, data_dir, "order_rows"))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_invalid_share: float = 0.25,
) -> DataFrame:
    """Publish files within the invalid-row threshold and quarantine the others in full."""
    raw_df = read_table(spark, data_dir, "order_rows")
    return apply_quality_gate(
        raw_df, output_dir or new_work_dir(spark, "gate"), max_invalid_share
    )


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows rejected only for a nonstandard date format or a percentage discount."""
    return repair_rejects(read_table(spark, data_dir, "order_rows").drop("arrived_at"))


def order_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose valid rows conflict or have a ship date before the order date."""
    return find_inconsistent_orders(
        valid_rows(read_table(spark, data_dir, "order_rows"))
    )


def field_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure violations of functional dependencies, such as postal code determining city."""
    return check_functional_dependencies(
        valid_rows(read_table(spark, data_dir, "order_rows"))
    )


def lossy_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts in valid rows that were misparsed or lost during casting, such as ``12,50``."""
    return find_conversion_losses(read_table(spark, data_dir, "order_rows"))


def restore_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postal codes that are missing leading zeros, with their restored values."""
    return find_truncated_postal_codes(
        valid_rows(read_table(spark, data_dir, "order_rows"))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows with a unit price over 10x or under one tenth of the product's median."""
    return find_price_outliers(valid_rows(read_table(spark, data_dir, "order_rows")))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of five valid and five invalid rows per file."""
    return sample_for_audit(read_table(spark, data_dir, "order_rows"), seed=seed)
