"""Near-duplicate clustering with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes with the same band key fall into
the same bucket, and every pair of nodes in a bucket must end up either compared or connected. This
takes two passes, neither of which materialises all pairs in a bucket:

1. Each node is compared with its bucket's hub (the lowest node id) and with a few dozen other nodes
   that have the same hub. This connects a near-duplicate cluster of any size in linear work.
2. In buckets that still contain multiple components, nodes outside the largest component are
   compared with all others, each pair only in the first band it shares. A near-duplicate cluster
   fills one bucket in every band; these buckets are merged into one group.

Both passes run on tiles of bounded size. Each tile is first filtered using only the sketches. Text
is then joined only to nodes in a candidate pair, and the tile emits just a spanning forest of edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordersieve.functions.values import total
from ordersieve.llm import odd_sketch
from ordersieve.llm.arrays import Ragged
from ordersieve.llm.corpus import doc_key, pack, unpack_row, text_or_empty
from ordersieve.llm.joins import (
    join_wide_rows,
    join_skewed_groups,
    build_star_partitions,
)
from ordersieve.llm.workers import configure_workers
from ordersieve.operators.components import connected_components
from ordersieve.operators.frames import pool
from ordersieve.workspace import checkpoint, scratch_tables

# Node weight is 1 + n_shingles // _SHINGLES_PER_WEIGHT. A tile compares two blocks of nodes.
_SHINGLES_PER_WEIGHT = 2048
_BLOCK_WEIGHT = 256

_PROFILE = ("n_shingles", "bands", "sketch")


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle length and minimum Jaccard similarity (``percent``) for two documents to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 80 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the sketches serve 80 to 100 percent"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``is_first`` flags exactly one row per connected component of the similarity graph. A
    component's id is its minimum ``doc_id``. Every edge is verified on the full shingle sets; the
    false-negative rate for a pair exactly at the threshold is about 4 in a million.

    A text shorter than the shingle length forms a single shingle, and long texts are not truncated.
    Null texts and texts without words have no shingles and match nothing. Matching uses only the
    text: a repeated row counts as a duplicate, and ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the one row per component that ``cluster_near_duplicates`` flags, with all its columns."""
    duplicates_df = _assign_components(docs, config).where("component_size > 1")
    decisions_df = duplicates_df.groupBy("key").agg(
        bool_or("is_first").alias("stays"), count("*").alias("n")
    )
    decisions_df = decisions_df.where("not stays or n > 1").drop("n")
    flagged_df = join_wide_rows(pack(docs, key=doc_key()), decisions_df, "key", "left")
    # Rows with the same id and text may differ in other columns, so break ties deterministically.
    min_row = min_by("row", col("row").cast("string")).alias("row")
    deduplicated_df = flagged_df.where("stays").groupBy("key").agg(min_row)
    return unpack_row(
        flagged_df.where("stays is null")
        .select("row")
        .union(deduplicated_df.select("row"))
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    configure_workers(docs.sparkSession)
    texts = docs.select(doc_key().alias("key"), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        signatures_df = store(_compute_signatures(texts, config.shingle_words))
        signatures_df = signatures_df.withColumn("place", struct("key", "row_id"))
        non_empty_df = signatures_df.where("n_shingles > 0")
        empty_df = signatures_df.where("n_shingles = 0")
        nodes_df = store(_build_nodes(non_empty_df))
        labels_df = _find_components(
            nodes_df.select("node", "place.key", *_PROFILE), texts, config, store
        )

        components_df = _components_by_shingle_set(
            store(_with_component_labels(nodes_df.drop(*_PROFILE), labels_df))
        )
        labelled_df = pool(
            join_skewed_groups(
                non_empty_df, components_df, "set_hash", "row_id", "left"
            ),
            empty_df,
        )
        representative = coalesce("first", "place")
        return checkpoint(
            labelled_df.select(
                "key",
                "key.doc_id",
                "n_shingles",
                representative["key"]["doc_id"].alias("component_id"),
                coalesce("rows", lit(1)).alias("component_size"),
                (representative["row_id"] == col("row_id")).alias("is_first"),
            )
        )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return Ragged.of_lengths(
            matrix.ravel(), [matrix.shape[1]] * len(matrix)
        ).to_arrow()

    def compute_batch_signatures(batches):
        for batch in batches:
            shingles = odd_sketch.shingle_sets(batch["text"], shingle_words)
            samples = odd_sketch.minhash_samples(shingles)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": shingles.lengths,
                    "set_hash": pa.array(
                        map(xxhash.xxh3_128_digest, shingles.rows()), pa.binary()
                    ),
                    "bands": to_list_array(odd_sketch.band_keys(samples)),
                    "sketch": to_list_array(odd_sketch.odd_sketches(samples)),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles long, set_hash binary, bands array<long>, sketch array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema).withColumn(
        "row_id", monotonically_increasing_id()
    )


def _build_nodes(signatures_df: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the first row and the row count as ``copies``."""
    first_row = F.min(struct("place", *_PROFILE)).alias("first")
    sets_df = signatures_df.groupBy("set_hash").agg(
        first_row, count("*").alias("copies")
    )
    return sets_df.select(
        "set_hash", "copies", "first.*", col("first.place.row_id").alias("node")
    )


def _with_component_labels(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = nodes_df.join(labels_df.hint("merge"), "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node")).fillna(
        1, "size"
    )


def _components_by_shingle_set(nodes_df: DataFrame) -> DataFrame:
    """Map each shingle set in a multi-row component to its ``first`` row and count of ``rows``."""
    components_df = nodes_df.groupBy("component").agg(
        F.min("place").alias("first"),
        F.sum("copies").alias("rows"),
        count("*").alias("holders"),
    )
    joined_df = join_skewed_groups(
        nodes_df, components_df.where("rows > 1"), "component", spread_by="node"
    )
    return joined_df.select("set_hash", "first", "rows", col("copies").alias("holders"))


def _find_components(
    nodes_df: DataFrame, texts: DataFrame, config: SimilarityConfig, store
) -> DataFrame:
    """Return the ``component`` and its ``size`` in nodes for every ``node`` that has an edge."""
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight")
    bands_df = nodes_df.select(
        "node", weight, posexplode("bands").alias("band", "bucket")
    )
    buckets_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("holders")
    )
    members_df = store(
        join_skewed_groups(bands_df, buckets_df.where("holders > 1"), "bucket", "node")
    )

    edges_df = store(_find_edges(_star_tiles(members_df), nodes_df, texts, config))
    # Skip two-node buckets: the first pass has already compared their only pair.
    members_df = members_df.where("holders > 2").drop("hub", "holders")
    unresolved_df = _unresolved_groups(
        store(_with_component_labels(members_df, connected_components(edges_df)))
    )
    extra_edges_df = _find_edges(
        _remaining_tiles(store(unresolved_df)), nodes_df, texts, config
    )
    return connected_components(edges_df.union(extra_edges_df))


def _group_key(name: Column, band: Column) -> Column:
    """Build the key of a comparison group; pairs that share a band before ``band`` are skipped."""
    return struct(name.alias("name"), band.alias("band"))


def _tile_key(group: Column, low: Column, high: Column) -> Column:
    """Build the key of the tile that compares blocks ``low`` and ``high`` of a group."""
    return struct(group.alias("group"), low.alias("low"), high.alias("high")).alias(
        "tile"
    )


def _star_tiles(members_df: DataFrame) -> DataFrame:
    pairs_df = (
        members_df.where("node != hub")
        .selectExpr("hub", "node as member", "weight")
        .distinct()
    )
    block = col("slice")
    return build_star_partitions(pairs_df).select(
        _tile_key(_group_key(col("hub"), lit(0)), block, block),
        block.alias("block"),
        col("member").alias("node"),
        col("member").alias("component"),
    )


def _unresolved_groups(members_df: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those in the bucket's largest component.

    Buckets are merged into one ``group`` if the same component is the majority in each and each
    contains at least a quarter of that component. This avoids shuffling the component once per
    band, at the cost of only a few extra comparisons.
    """
    counts_df = members_df.groupBy("bucket", "component", "size").agg(
        count("*").alias("nodes")
    )
    buckets_df = counts_df.groupBy("bucket").agg(
        F.max(struct("nodes", "component", "size")).alias("main"),
        F.sum("nodes").alias("holders"),
    )
    unresolved_df = join_skewed_groups(
        members_df, buckets_df.where("main.nodes < holders"), "bucket", "node"
    )
    main_component = col("main.component")
    merged_group = when(
        expr("2 * main.nodes > holders and 4 * main.nodes >= main.size"),
        _group_key(main_component, lit(0)),
    )
    group = merged_group.otherwise(_group_key(col("bucket"), col("band"))).alias(
        "group"
    )
    is_main = (col("component") == main_component).alias("is_main")
    return unresolved_df.select(
        group, "node", "component", "weight", is_main
    ).distinct()


def _remaining_tiles(members_df: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are main-component blocks.

    Main-component blocks are numbered last.
    """
    groups_df = members_df.groupBy("group").agg(
        total(when(col("is_main"), col("weight"))).alias("main"),
        total(when(~col("is_main"), col("weight"))).alias("others"),
        count("*").alias("holders"),
    )
    is_large = col("main") + col("others") > _BLOCK_WEIGHT
    n_other_blocks = ceil(col("others") / _BLOCK_WEIGHT)
    n_main_blocks = when(is_large, ceil(col("main") / _BLOCK_WEIGHT)).otherwise(0)
    in_main_block = is_large & col("is_main")
    node_hash = xxhash64("node")
    block = when(in_main_block, n_other_blocks + pmod(node_hash, n_main_blocks))
    n_partners = when(in_main_block, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    assigned_df = join_skewed_groups(
        members_df, groups_df, "group", spread_by="node"
    ).select(
        "*",
        block.otherwise(pmod(node_hash, n_other_blocks)).alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tile = _tile_key(
        col("group"), least("block", "partner"), greatest("block", "partner")
    )
    return assigned_df.select(tile, "block", "node", "component")


def _find_edges(
    tiles_df: DataFrame, nodes_df: DataFrame, texts: DataFrame, config: SimilarityConfig
):
    """Return edges (``a``, ``b``) connecting each tile's nodes that meet the similarity threshold."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_candidate_pairs(tile, config)))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        edges = tile["node"].to_numpy()[_verified_pairs(tile, config)]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    sketches_df = join_wide_rows(nodes_df, tiles_df, "node")
    candidates_df = sketches_df.groupBy("tile").applyInArrow(
        filter_candidates, sketches_df.schema
    )
    # Deduplicate after the join, since duplicate input rows match the same node more than once.
    with_text_df = (
        join_wide_rows(texts, candidates_df, "key")
        .drop("key")
        .dropDuplicates(["tile", "node"])
    )
    return with_text_df.groupBy("tile").applyInArrow(
        verify_candidates, "a long, b long"
    )


def _candidate_pairs(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Return the row index pairs that are assigned to this tile and pass the sketch filter."""

    def to_matrix(name: str) -> np.ndarray:
        return tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)

    tile_key = tile["tile"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == tile_key["low"])
    right = np.flatnonzero(blocks == tile_key["high"])
    sketches = to_matrix("sketch")
    components = tile["component"].to_numpy()
    estimates = odd_sketch.estimate_similarities(sketches[left], sketches[right])
    is_candidate = estimates >= config.percent / 100 - odd_sketch.ESTIMATE_MARGIN
    is_candidate &= components[left, None] != components[right]
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1)
        if tile_key["low"] == tile_key["high"]
        else is_candidate
    )
    a, b = left[rows], right[columns]

    min_size, max_size = np.sort(
        tile["n_shingles"].to_numpy()[np.stack([a, b])], axis=0
    )
    passes_size_filter = 100 * min_size >= config.percent * max_size
    earlier_bands = to_matrix("bands")[:, : tile_key["group"]["band"]]
    shares_earlier_band = (earlier_bands[a] == earlier_bands[b]).any(axis=1)
    return np.stack([a, b], axis=1)[passes_size_filter & ~shares_earlier_band]


def _verified_pairs(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    shingles = odd_sketch.shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    ).rows()
    components = tile["component"].to_numpy().copy()
    verified = []
    for a, b in _candidate_pairs(tile, config).tolist():
        if components[a] == components[b]:
            continue
        n_shared = len(np.intersect1d(shingles[a], shingles[b], assume_unique=True))
        if 100 * n_shared >= config.percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            verified.append((a, b))
            components[components == components[b]] = components[a]
    return np.array(verified, np.int64).reshape(-1, 2)
