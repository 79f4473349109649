"""Customer records, product records and sales metrics derived from the valid order rows."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.mart import export_mart, read_mart
from ordersieve.operators.customers import (
    address_history,
    fill_customer_fields,
    cluster_customer_ids,
    find_similar_names,
)
from ordersieve.operators.resends import union_deliveries
from ordersieve.operators.sales import (
    build_golden_products,
    restate_sales_by_month_end,
    roll_up_sales,
)
from ordersieve.operators.validation import valid_rows
from ordersieve.sinks.datasets import save_table
from ordersieve.sources.tables import read_table
from ordersieve.workspace import new_work_dir


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill blank customer attributes in the valid rows from that customer's earlier rows."""
    return fill_customer_fields(valid_rows(read_table(spark, data_dir, "order_rows")))


def misspelled_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names with the same postal code and an edit distance of one."""
    return find_similar_names(valid_rows(read_table(spark, data_dir, "order_rows")))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer ids that belong to one person, across address changes and new accounts."""
    return cluster_customer_ids(valid_rows(read_table(spark, data_dir, "order_rows")))


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's address history as an SCD Type 2 table, and read it back."""
    path = f"{output_dir or new_work_dir(spark, 'history')}/address_history"
    return save_table(
        address_history(valid_rows(read_table(spark, data_dir, "order_rows"))), path
    )


def product_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per product, and read the table back."""
    path = f"{output_dir or new_work_dir(spark, 'products')}/product_master"
    return save_table(
        build_golden_products(valid_rows(read_table(spark, data_dir, "order_rows"))),
        path,
    )


def export_order_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export facts, addresses and products as plain Parquet, and read them back joined."""
    path = f"{output_dir or new_work_dir(spark, 'mart')}/order_mart"
    export_mart(read_table(spark, data_dir, "order_rows"), path)
    return read_mart(spark, path)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order month's metrics as of every month end, with restatements from later deliveries."""
    initial_df, resends_df = (
        read_table(spark, data_dir, name) for name in ("order_rows", "order_resends")
    )
    return restate_sales_by_month_end(
        valid_rows(union_deliveries(initial_df, resends_df))
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit of current orders by month, region and category, with subtotals."""
    return roll_up_sales(valid_rows(read_table(spark, data_dir, "order_rows")))
