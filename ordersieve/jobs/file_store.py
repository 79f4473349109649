"""Maintain a table of clean rows that supports replacing and deleting whole source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from ordersieve.operators.dedup import clean_rows
from ordersieve.operators.frames import pool
from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.operators.validation import valid_rows
from ordersieve.schema import BUSINESS_KEY, FILE_BUSINESS_KEY, LINE_ID
from ordersieve.sinks.merging import replace_files
from ordersieve.sinks.table import SnapshotTable
from ordersieve.workspace import checkpoint


class CleanFileStore:
    """Store clean rows clustered by source file, plus the arrival time of each stored version.

    Small source files share a data file, while a large one spans several. A change rewrites only
    the data files that contain rows from the affected source files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = SnapshotTable(spark, f"{path}/rows", cluster_by=LINE_ID)
        self.versions = SnapshotTable(spark, f"{path}/arrivals")

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the store with the initial deliveries."""
        self.rows.overwrite(clean_rows(valid_rows(raw_df)))
        self.versions.overwrite(_latest_arrival_per_file(raw_df, "arrived_at"))

    def replace(self, resends_df: DataFrame) -> DataFrame:
        """Apply each file's latest version if newer than the stored one; report per file."""
        stored_at = col("arrived_at")
        resent_at = col("resent_at")
        outcome = (
            when(resent_at.isNull(), "untouched")
            .when(stored_at.isNull(), "added")
            .when(resent_at > stored_at, "replaced")
            .otherwise("stale")
        )
        files_df = self.versions.read().join(
            _latest_arrival_per_file(resends_df, "resent_at"), "source_file", "full"
        )
        files_df = checkpoint(files_df.withColumn("outcome", outcome))
        changed_files_df = files_df.where(col("outcome").isin("added", "replaced"))
        versions_df = changed_files_df.select(
            "source_file", resent_at.alias("arrived_at")
        )
        new_rows_df = clean_rows(
            valid_rows(
                skew_aware_join(
                    resends_df, versions_df, versions_df.columns, "left_semi"
                )
            )
        )

        before_df = self.rows.read()
        # Commit rows first: if the job fails between the writes, a rerun reapplies these versions.
        replace_files(self.rows, changed_files_df, new_rows_df)
        latest_arrival = greatest(stored_at, resent_at).alias("arrived_at")
        self.versions.overwrite(files_df.select("source_file", latest_arrival))
        after_df = self.rows.read()

        tagged_df = pool(_tag_change_side(before_df, -1), _tag_change_side(after_df, 1))
        key_changes_df = (
            skew_aware_join(
                tagged_df,
                changed_files_df.select("source_file"),
                ["source_file"],
                "left_semi",
            )
            .groupBy(*FILE_BUSINESS_KEY)
            .agg(F.sum("side").alias("side"))
            .groupBy("source_file")
            .agg(*_count_before_after("keys_gone", "keys_new"))
        )
        row_counts_df = tagged_df.groupBy("source_file").agg(
            *_count_before_after("rows_before", "rows_after")
        )
        report_df = files_df.select("source_file", "outcome").join(
            row_counts_df, "source_file", "left"
        )
        return report_df.join(key_changes_df, "source_file", "left").fillna(0)

    def purge(self, removed_df: DataFrame) -> DataFrame:
        """Delete the rows of the files listed in ``file_name``; report on each file that had rows.

        ``keys_lost`` counts a file's business keys that appear in no remaining file.
        """
        removed_df = checkpoint(
            removed_df.select(col("file_name").alias("source_file")).distinct()
        )
        before_df = self.rows.read()
        replace_files(self.rows, removed_df)
        self.versions.overwrite(
            self.versions.read().join(removed_df, "source_file", "left_anti")
        )
        after_df = self.rows.read()

        deleted_rows_df = _tag_change_side(
            skew_aware_join(before_df, removed_df, ["source_file"], "left_semi"), -1
        )
        keys_df = SkewAwareGroups(
            pool(deleted_rows_df, _tag_change_side(after_df, 1)), BUSINESS_KEY
        ).agg(F.max("side").alias("side"))
        lost_key_counts_df = (
            SkewAwareGroups(deleted_rows_df, BUSINESS_KEY)
            .join(keys_df.where(col("side") < 0), "left_semi")
            .groupBy("source_file")
            .agg(count("*").alias("keys_lost"))
        )
        tagged_df = pool(_tag_change_side(before_df, -1), _tag_change_side(after_df, 1))
        row_counts_df = tagged_df.groupBy("source_file").agg(
            *_count_before_after("rows_before", "rows_after")
        )
        report_df = row_counts_df.join(
            removed_df.withColumn("removed", lit(True)), "source_file", "left"
        )
        return (
            report_df.join(lost_key_counts_df, "source_file", "left")
            .fillna({"removed": False, "keys_lost": 0})
            .select("source_file", "removed", "rows_before", "rows_after", "keys_lost")
        )


def _latest_arrival_per_file(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("source_file").agg(F.max("arrived_at").alias(output_col))


def _tag_change_side(df: DataFrame, side: int) -> DataFrame:
    """Select the key columns and tag them with ``side``: -1 before a change, 1 after it."""
    return df.select(*FILE_BUSINESS_KEY, "line_no", lit(side).alias("side"))


def _count_before_after(before_alias: str, after_alias: str) -> list[Column]:
    side = col("side")
    return [
        count_if(side < 0).alias(before_alias),
        count_if(side > 0).alias(after_alias),
    ]
