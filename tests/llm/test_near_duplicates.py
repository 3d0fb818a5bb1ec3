"""Test SimHash and embedding near-duplicate detection against brute-force results."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airwarden.llm.components import EDGE_SCHEMA, with_connected_components
from airwarden.llm.embedding_dedup import find_near_duplicate_vectors
from airwarden.llm.quantizer import encode_sketches, decode_sketches
from airwarden.llm.rows import GROUP_SIZE_COLUMN, salted_join_groups
from airwarden.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    build_band_masks,
    find_near_duplicate_groups,
)
from airwarden.session import overridden
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    min_component_ids,
    table,
    with_conflicting_columns,
    make_words,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_near_duplicates():
    """Yield clusters of texts in which each text differs from the previous one by at most two words."""
    rng = random.Random(3)
    for cluster_id in range(12):
        words = make_words(cluster_id, 300)
        for _ in range(25):
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(300)] = str(rng.random())
            yield " ".join(words)


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "A b\tc\n d",
        "a b c d e",
        "ÀB c d e f",
        " ".join(make_words(0, 70_000)),
    ]
    rows = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", simhash_fingerprint(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    assert [value % 2**64 for _, value in rows] == [
        plain.simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, tile_size, lane_size",
    [(4, 3, 16_384), (9, 4_096, 16_384), (20, 64, 1)],
)
def test_simhash_groups_match_brute_force(spark, max_distance, tile_size, lane_size):
    texts = [*make_near_duplicates(), None, "", " "]
    ids = random.Random(5).sample(range(-500, 500), len(texts))
    fingerprints = [plain.simhash(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = min_component_ids(
        ids,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )
    docs_df = make_documents(spark, zip(ids, texts, strict=True))
    groups_df = find_near_duplicate_groups(
        docs_df, max_distance=max_distance, tile_size=tile_size, lane_size=lane_size
    )
    assert sorted(groups_df.select("doc_id", "component_id").collect()) == sorted(
        zip(ids, expected, strict=True)
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**10, 10**12])
def test_band_masks_bound_bucket_size_and_cover_all_pairs_within_hamming_radius(count):
    masks = build_band_masks(count, 4, 16_384)
    differences = np.array(
        [sum(bits) for bits in itertools.combinations([1 << n for n in range(64)], 4)],
        np.uint64,
    )
    assert np.logical_or.reduce(
        [differences & np.uint64(mask) == 0 for mask in masks]
    ).all()
    assert len(masks) <= 35 and all(
        count >> mask.bit_count() <= 2 * 16_384 for mask in masks
    )


def test_drop_near_duplicates_shuffles_texts_once(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            make_documents(spark, [(1, "one text"), (2, "one text"), (3, "another")])
        )
        plan = deduplicated_df._sc._jvm.PythonSQLUtils.explainString(
            deduplicated_df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert (
        sum(bool(re.search(r"\b(row|first)#", columns)) for columns in shuffle_inputs)
        == 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (" ".join(make_words(seed, 50)) for seed in range(3))
    rows = [
        (4, first),
        (4, first),
        (4, first.upper()),
        (9, first),
        (None, first),
        (None, second),
        (4, third),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert preserves_conflicting_columns(deduplicated_df)
    result = sorted(
        ((row.doc_id, (row.text or "").lower()) for row in deduplicated_df.collect()),
        key=str,
    )
    assert result == sorted([(4, first), (None, second), (4, third), (7, "")], key=str)
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(200), 200)
    pairs = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(300, 700))]
    edges_df = table(spark, ((max(pair), min(pair)) for pair in pairs), EDGE_SCHEMA)
    nodes_df = spark.range(1_000).select(
        F.col("id").alias("node"), (-F.col("id")).alias("least_id")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = dict(
            with_connected_components(nodes_df, edges_df)
            .select("node", "component_id")
            .collect()
        )
    assert result == dict(
        enumerate(min_component_ids([-node for node in range(1_000)], pairs))
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("key")
    )
    groups_df = skewed_df.groupBy("key").agg(F.count("*").alias(GROUP_SIZE_COLUMN))
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join_groups(skewed_df, groups_df, "key", F.col("id"))
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def make_clustered_vectors():
    """Generate loose clusters with many near-threshold pairs, one dense cluster, exact duplicates and singletons."""
    rng = np.random.default_rng(7)
    centroids = rng.standard_normal((400, 30))
    loose_clusters = np.repeat(centroids[:150], 4, axis=0) + 0.3 * rng.standard_normal(
        (600, 30)
    )
    dense_cluster = centroids[150] + 0.05 * rng.standard_normal((300, 30))
    return rng.permutation(
        np.vstack(
            [
                loose_clusters,
                dense_cluster,
                centroids[151:],
                loose_clusters[:20],
                3 * loose_clusters[:5],
            ]
        )
    )


def brute_force_links(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(points), dtype=bool)


def test_vector_degrees_and_components_match_brute_force(spark):
    points = make_clustered_vectors()
    adjacency = brute_force_links(points)
    vectors_df = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    rows = (
        find_near_duplicate_vectors(
            vectors_df, min_cosine=0.9, recall=1.0, tile_size=40
        )
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == min_component_ids(
        range(len(points)), np.argwhere(adjacency)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_recall_near_threshold_with_index_trained_on_small_sample(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((2_000, 64))
    points = np.vstack(
        [base_vectors, base_vectors + 0.45 * rng.standard_normal(base_vectors.shape)]
    ).astype(np.float32)
    expected = brute_force_links(points.astype(float)).sum(axis=1)
    vectors_df = table(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<float>"
    )
    rows = (
        find_near_duplicate_vectors(vectors_df, sample_values=64 * 500)
        .orderBy("vec_id")
        .collect()
    )
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 1_000


@pytest.mark.parametrize("sample_rows, share", [(8 * 39, 0.99), (8 * 10, 1.0)])
def test_high_dimensional_recall_with_eight_samples_per_inverted_list(
    spark, sample_rows, share
):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((3_000, 768))
    points = np.vstack(
        [base_vectors, base_vectors + 0.47 * rng.standard_normal(base_vectors.shape)]
    ).astype(np.float32)
    expected = brute_force_links(points.astype(float)).sum(axis=1)
    vectors_df = table(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<float>"
    )
    rows = (
        find_near_duplicate_vectors(vectors_df, sample_values=768 * sample_rows)
        .orderBy("vec_id")
        .collect()
    )
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= share * expected.sum() > 3_000


@pytest.mark.parametrize("length", [1, 7, 64, 768])
def test_sketch_uses_four_bits_per_dimension_and_bounds_reconstruction_error(length):
    rng = np.random.default_rng(length)
    points = np.vstack(
        [
            rng.standard_normal((200, length)),
            rng.standard_cauchy((200, length)),
            -np.eye(length),
        ]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    sketches = encode_sketches(unit_vectors)
    decoded, error_bounds = decode_sketches(sketches, length)
    assert sketches.nbytes == len(unit_vectors) * (math.ceil(length / 2) + 1)
    assert (
        np.linalg.norm(unit_vectors - decoded, axis=1) <= error_bounds + 1e-6
    ).all() and error_bounds[:200].max() < 0.25


def test_vector_deduplication_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-302]),
        (21, [1e-300, 1e-302]),
        (None, [5.0, 0.1]),
        (23, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA)
    )
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (23, 0, 23, True),
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
