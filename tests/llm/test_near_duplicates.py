"""Test near-duplicate detection and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.components import connected_components, with_group_minimum
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import duplicate_groups
from shelfcast.operators.skew import SKEW_THRESHOLD_SETTING
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, documents, make_text, words
from tests.support import collect_column


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, shingle_size=5):
    shingle_sets = []
    for text in texts:
        tokens = text.encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[pos : pos + shingle_size])
                for pos in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signatures_estimate_jaccard_similarity_of_small_and_large_sets(size):
    minhash = MinHash()
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(500):
        union = rng.integers(0, 2**64, size, np.uint64)
        a = np.sort(union)
        b = np.sort(union[: size * 4 // 5])
        estimates.append((minhash.signature(a) == minhash.signature(b)).mean())
        assert set(minhash.buckets(a)) & set(minhash.buckets(b))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_similarity_threshold_case_folding_and_short_texts(spark):
    base_words = words(14, 1)
    texts = [" ".join(base_words[:count]) for count in (14, 12)] + [
        " ".join(base_words[3:])
    ]
    texts += [
        "Two  WORDS",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "",
        " ",
        None,
    ]
    groups_df = duplicate_groups(documents(spark, texts))
    assert collect_column(groups_df, "component_id", "doc_id") == [
        0,
        0,
        2,
        3,
        3,
        *range(5, 13),
    ]
    assert collect_column(groups_df, "n_shingles", "doc_id") == [
        10,
        8,
        7,
        *[1] * 7,
        0,
        0,
        0,
    ]


def test_long_texts_are_compared_without_truncation(spark):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        LONG_TEXT,
        first_half + make_text(90_000, 3),
        make_text(2000, 4) + LONG_TEXT,
    ]
    assert collect_column(
        duplicate_groups(documents(spark, texts)), "component_id", "doc_id"
    ) == [0, 1, 0]


@pytest.mark.parametrize(
    "block_shingles", [500_000, 1_500], ids=["one tile", "many tiles"]
)
def test_groups_match_brute_force_when_star_edges_are_insufficient(
    spark, set_conf, block_shingles
):
    set_conf(SKEW_THRESHOLD_SETTING, 20)
    rng = random.Random(3)
    article = words(150, 1)
    passage = make_text(60, 2)
    texts = [apply_random_edits(article, rng.randrange(7), rng) for _ in range(120)]
    texts += [
        f"{passage} {make_text(rng.randrange(3, 40), 100 + n)}" for n in range(120)
    ]
    texts += [
        " ".join(words(400, 3)[start : start + 100]) for start in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    groups_df = duplicate_groups(documents(spark, texts), block_shingles=block_shingles)
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts)


def test_finds_duplicate_pair_when_every_bucket_center_is_dissimilar(spark):
    minhash = MinHash(bands=1, band_bins=1)
    passage = make_text(300, 1)
    shared_bucket = minhash.buckets(minhash.shingles(passage))
    texts = (f"{passage} {make_text(100, seed)}" for seed in range(2, 99))
    center, member, *_ = (
        t for t in texts if minhash.buckets(minhash.shingles(t)) == shared_bucket
    )
    groups_df = duplicate_groups(
        documents(spark, [center, member, f"{member} more"]), minhash
    )
    assert collect_column(groups_df, "component_id", "doc_id") == [0, 1, 1]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(800, 999)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges * 2, "x bigint, y bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


@pytest.mark.usefixtures("uncoalesced")
def test_skewed_group_is_split_across_partitions(spark):
    result_df = with_group_minimum(
        spark.range(7, 8007).withColumn("key", col("id") * 0), "key", "id", "least"
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "least").count().collect()
    )
    assert {row.least for row in partition_counts} == {7} and max(
        row["count"] for row in partition_counts
    ) < 2500
