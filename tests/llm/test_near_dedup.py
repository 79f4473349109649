"""Test near-duplicate clustering against brute-force pairwise comparison on synthetic text."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordersieve.llm import near_dedup, odd_sketch
from ordersieve.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

LONG_WORDS = random_words("long", 100_000)
EDGE_CASE_ROWS = [
    (None, "no id at all"),
    (None, "Few WORDS"),
    (1, None),
    (2, ""),
    (3, " "),
    (4, "few\nwords"),
    (5, "É"),
    (6, "é"),
    (7, "twice"),
    (7, "twice"),
    (7, "same id"),
    (8, " ".join(LONG_WORDS)),
    (9, " ".join(LONG_WORDS[:90_000])),
    (10, " ".join(LONG_WORDS[:60_000])),
]


def brute_force_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text.lower())
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted([components[a], components[b]])
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return sorted(
        (doc_id, len(doc_shingles), components[doc_id])
        for doc_id, doc_shingles in shingles.items()
    )


def variants(seed: str, count: int, edit_counts: range) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = random_words(seed, 100)
        for position in rng.sample(range(100), rng.choice(edit_counts)):
            words[position] = f"edit{position}"
        texts.append(" ".join(words))
    return texts


def test_similar_pairs_have_accurate_estimates_and_share_lsh_bands():
    word_lists = [random_words(n, 100) for n in range(500)]
    left, right = (
        odd_sketch.minhash_samples(
            odd_sketch.shingle_sets(pa.array(map(" ".join, side)), 1)
        )
        for side in (
            [words[:90] for words in word_lists],
            [words[10:] for words in word_lists],
        )
    )
    estimates = odd_sketch.estimate_similarities(
        *map(odd_sketch.odd_sketches, (left, right))
    )
    match_estimates = estimates.diagonal()
    assert (
        match_estimates.mean() == pytest.approx(0.8, abs=0.005)
        and match_estimates.std() < 0.033
    )
    assert (
        np.triu(estimates, 1).max()
        < 0.8 - odd_sketch.ESTIMATE_MARGIN
        < match_estimates.min()
    )
    shared_bands = (odd_sketch.band_keys(left) == odd_sketch.band_keys(right)).sum(
        axis=1
    )
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        42 * 0.8**6, rel=0.05
    )


def test_clusters_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 16)
    chain = random_words("chain", 400)
    boundary = random_words("boundary", 101)
    texts = [
        *variants("tight", 150, range(3)),
        *variants("loose", 150, range(3, 8)),
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 10)],
        *[" ".join(words) for words in (boundary, boundary[:81], boundary[21:])],
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 2)
    assert 20 < len({component for _, _, component in expected}) < 150
    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert (
        collect_sorted_rows(clusters, "doc_id", "n_shingles", "component_id")
        == expected
    )


@pytest.mark.parametrize("bands", [1, 5])
def test_remaining_tiles_cover_each_cross_component_pair_once(
    spark, monkeypatch, bands
):
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 8)
    components = {node: 0 if node < 60 else node // 2 for node in range(90)}
    nodes = [
        (node, 1, component, 2 if component else 60)
        for node, component in components.items()
    ]
    unresolved_rows = [
        (100 + band, band, *node) for band in range(bands) for node in nodes
    ]
    resolved_rows = [(200, 9, 1000 + node, 1, 1000, 60) for node in range(60)]
    schema = "bucket long, band int, node long, weight long, component long, size long"
    tiles = {}
    buckets = spark.createDataFrame(unresolved_rows + resolved_rows, schema)
    for row in near_dedup._remaining_tiles(
        near_dedup._unresolved_groups(buckets)
    ).collect():
        tiles.setdefault(row.tile, []).append(row)
    actual_pairs = [
        tuple(sorted((a.node, b.node)))
        for tile, tile_rows in tiles.items()
        for a, b in combinations(tile_rows, 2)
        if {a.block, b.block} == {tile.low, tile.high} and a.component != b.component
    ]
    expected_pairs = [
        (a, b) for a, b in combinations(range(90), 2) if components[a] != components[b]
    ]
    assert sorted(actual_pairs) == expected_pairs
    assert (
        max(map(len, tiles.values())) < 30 and len({tile.group for tile in tiles}) == 1
    )


def test_handles_edge_case_rows(spark, large_data_paths):
    clusters = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    columns = "doc_id", "component_id", "n_shingles", "component_size", "is_first"
    assert collect_sorted_rows(clusters, *columns) == [
        (None, None, 1, 1, True),
        (None, 4, 1, 2, False),
        (1, 1, 0, 1, True),
        (2, 2, 0, 1, True),
        (3, 3, 0, 1, True),
        (4, 4, 1, 2, True),
        (5, 5, 1, 1, True),
        (6, 6, 1, 1, True),
        (7, 7, 1, 1, True),
        (7, 7, 1, 2, False),
        (7, 7, 1, 2, True),
        (8, 8, 99_996, 2, True),
        (9, 8, 89_996, 2, False),
        (10, 10, 59_996, 1, True),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).toArrow()
    assert [n for (n,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        10,
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(documents(spark, [])), "component_id"
        )
        == []
    )


def test_rejects_threshold_below_supported_range():
    with pytest.raises(ValueError, match="80 to 100"):
        SimilarityConfig(percent=50)
