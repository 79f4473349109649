"""Export curated orders as a star schema of plain Parquet directories, for Parquet-only tools.

``order_facts`` joins ``customer_addresses`` on ``customer_id`` and ``address_version`` =
``version``, and ``products`` on ``product_id``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from ordersieve.operators.customers import address_history
from ordersieve.operators.dedup import get_current_rows
from ordersieve.operators.frames import pool
from ordersieve.operators.sales import PRODUCT_FIELDS, build_golden_products
from ordersieve.operators.sifting import split_by_bloom_filter
from ordersieve.operators.skew import skew_aware_join
from ordersieve.operators.validation import valid_rows
from ordersieve.schema import BUSINESS_KEY
from ordersieve.sinks.datasets import save_table
from ordersieve.storage import escape_glob
from ordersieve.workspace import checkpoint_with_metrics, scratch_tables

MEASURES = ("sales", "quantity", "discount", "profit")
_ADDRESS_FIELDS = ("city", "state", "postal_code")


def export_mart(raw_df: DataFrame, path: str) -> None:
    """Overwrite the fact and dimension tables under ``path`` from the input's current rows."""
    with scratch_tables(raw_df.sparkSession) as store:
        current_df = get_current_rows(
            valid_rows(raw_df), [*MEASURES, *_ADDRESS_FIELDS, *PRODUCT_FIELDS], store
        )
        save_table(
            build_golden_products(current_df, are_current=True), f"{path}/products"
        )
        addresses_df = address_history(current_df, are_current=True)
        facts_df = _with_address_version(
            current_df, save_table(addresses_df, f"{path}/customer_addresses")
        )
        save_table(
            facts_df.select(*BUSINESS_KEY, *MEASURES, "address_version"),
            f"{path}/order_facts",
        )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported fact table and left join its address and product dimensions."""
    facts_df, addresses_df, products_df = (
        spark.read.parquet(f"{escape_glob(path)}/{name}")
        for name in ("order_facts", "customer_addresses", "products")
    )
    address_keys = ["customer_id", "address_version"]
    salt = F.hash("order_id")
    addresses_df = addresses_df.withColumnRenamed("version", "address_version").select(
        *address_keys, *_ADDRESS_FIELDS
    )
    joined_df = skew_aware_join(facts_df, addresses_df, address_keys, "left", salt)
    products_df = products_df.select("product_id", *PRODUCT_FIELDS)
    joined_df = skew_aware_join(joined_df, products_df, ["product_id"], "left", salt)
    return joined_df.select(*facts_df.columns, *_ADDRESS_FIELDS, *PRODUCT_FIELDS)


def _with_address_version(current_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Add ``address_version``, using a Bloom filter to skip the join for first-address orders."""
    join_keys = ["customer_id", "order_date"]
    other_versions_df = _resolve_address_versions(
        current_df.select(*join_keys), addresses_df
    ).where("address_version is distinct from 1")
    other_versions_df, metrics = checkpoint_with_metrics(
        other_versions_df, count=count("*")
    )
    key_hash = xxhash64(*join_keys)
    candidates_df, first_version_df = split_by_bloom_filter(
        current_df, key_hash, other_versions_df.select(key_hash), metrics["count"]
    )
    joined_df = skew_aware_join(
        candidates_df,
        other_versions_df.withColumn("is_other", lit(True)),
        join_keys,
        "left",
    )
    version = when(col("is_other"), col("address_version")).otherwise(1)
    return pool(joined_df, first_version_df).withColumn("address_version", version)


def _resolve_address_versions(
    order_dates_df: DataFrame, addresses_df: DataFrame
) -> DataFrame:
    """Forward-fill address versions over order dates; every version starts on an order date."""
    version_starts_df = addresses_df.select(
        "customer_id", col("valid_from").alias("order_date"), "version"
    )
    timeline_df = (
        pool(order_dates_df, version_starts_df)
        .groupBy(*order_dates_df.columns)
        .agg(F.max("version").alias("version"))
    )
    # A customer has at most one row per calendar day, which bounds the window partition size.
    running_window = Window.partitionBy("customer_id").orderBy("order_date")
    return timeline_df.select(
        *order_dates_df.columns,
        F.max("version").over(running_window).alias("address_version"),
    )
