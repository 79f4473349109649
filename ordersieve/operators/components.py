"""Connected components for clustering members linked, directly or transitively, by shared keys.

Large graphs are reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020): each node merges into the neighbor with the smallest hash.
Each iteration removes a constant fraction of the nodes regardless of topology, so a path of n edges
takes about log n iterations, compared with n for label propagation.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ordersieve.operators.skew import SkewAwareGroups, skew_aware_join
from ordersieve.workspace import checkpoint, checkpoint_with_metrics

# Contraction stops at this edge count; a single task can process the rest in a few megabytes.
SINGLE_TASK_MAX_EDGES_SETTING = "spark.ordersieve.finalLinks"
DEFAULT_SINGLE_TASK_MAX_EDGES = 200_000


def cluster_members(
    df: DataFrame, member_col: str, keys: Sequence[str], spread_by: Column | None = None
) -> DataFrame:
    """Return each distinct member with its ``cluster`` (the smallest member) and ``cluster_size``.

    Members are connected if they have rows with equal ``keys``; rows with a null key create no
    edges. ``df`` is scanned three times. See ``SkewAwareGroups`` for ``spread_by``.
    """
    # Connect each member to the smallest member with the same key to avoid generating all pairs.
    groups = SkewAwareGroups(df.dropna(subset=list(keys)), keys, spread_by)
    shared_keys_df = groups.agg(
        F.min(member_col).alias("a"), F.max(member_col).alias("last")
    ).where("a < last")
    edges_df = groups.join(shared_keys_df.drop("last")).select(
        "a", col(member_col).alias("b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", member_col)
    return (
        df.select(member_col)
        .distinct()
        .join(components_df, member_col, "left")
        .select(
            member_col,
            coalesce("component", member_col).alias("cluster"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and the component's ``size``.

    Edges connect distinct nodes ``a`` and ``b``. A component is identified by its smallest node.
    """
    max_edges = int(
        edges_df.sparkSession.conf.get(
            SINGLE_TASK_MAX_EDGES_SETTING, str(DEFAULT_SINGLE_TASK_MAX_EDGES)
        )
    )
    contractions = []
    edges_df, n_edges = _deduplicate_edges(edges_df)
    while n_edges > max_edges:
        merges_df = checkpoint(_choose_merge_targets(edges_df, seed=len(contractions)))
        contractions.append(merges_df)
        edges_df, n_edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "a", "b", merges_df), "b", "a", merges_df
            )
        )

    labels_df = _label_in_one_task(edges_df)
    for merges_df in reversed(contractions):
        labels_df = checkpoint(_relabel_nodes(merges_df, "label", "node", labels_df))
    label_groups = SkewAwareGroups(labels_df, ["label"], spread_by=F.hash("node"))
    summary_df = label_groups.agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return label_groups.join(summary_df).drop("label")


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, and return the remaining edges with their count."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    distinct_df = edges_df.where("a != b").select(*endpoints).distinct()
    distinct_df, metrics = checkpoint_with_metrics(distinct_df, links=count("*"))
    return distinct_df, metrics["links"]


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``label``: itself or a neighbor, whichever has the smallest hash."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("node")
        )

    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        least(hash_priority("a"), hash_priority("b")).alias("best"),
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("label"))


def _relabel_nodes(
    df: DataFrame, node_col: str, other_col: str, labels_df: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabeled nodes unchanged."""
    mapping_df = labels_df.select(
        col("node").alias(node_col), col("label").alias("_new")
    )
    joined_df = skew_aware_join(
        df, mapping_df, [node_col], "left", spread_by=F.hash(other_col)
    )
    return joined_df.select(other_col, coalesce("_new", node_col).alias(node_col))


def _label_in_one_task(edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` a component ``label`` by union-find. The edges must fit in one task."""

    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parent[find_root(a)] = find_root(b)
        if parent:
            labels = [find_root(node) for node in parent]
            yield pa.record_batch([list(parent), labels], schema=batch.schema)

    return checkpoint(
        edges_df.coalesce(1)
        .mapInArrow(union_find, edges_df.schema)
        .toDF("node", "label")
    )
