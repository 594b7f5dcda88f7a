"""Tests for SimHash fingerprints, similarity edges and clusters against brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from cardworth.llm import jobs
from cardworth.llm.components import connected_components
from cardworth.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from cardworth.llm.skew import salted_join
from cardworth.runtime import checkpoint, create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import helpers
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_text,
    find_connected_components,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("distance", "list_size"),
    [(0, 9), (1, 9), (2, 1), (2, 4), (2, 10**6), (3, 4), (3, 10**6), (4, 30)],
)
def test_edges_yield_same_components_as_brute_force(spark, distance, list_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**63, 2**64 - 1] * 10
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(700)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = create_local_df(
        spark,
        [(bits - (bits >> 63 << 64),) for bits in fingerprints],
        "fingerprint bigint",
    )
    edges_df = build_similarity_edges(
        fingerprints_df, SimHashConfig(max_distance=distance, max_list_size=list_size)
    )
    edges = {
        tuple(sorted(bits % 2**64 for bits in edge)) for edge in edges_df.collect()
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    }
    assert (
        edges == similar_pairs
        if list_size > len(fingerprints)
        else edges <= similar_pairs
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_dense_cluster_has_few_edges_per_node(spark):
    fingerprints_df = spark.range(2**12).selectExpr("id as fingerprint")
    edges = build_similarity_edges(fingerprints_df).distinct().collect()
    assert len(edges) < 15 * 2**12 and set(
        find_connected_components(range(2**12), edges).values()
    ) == {0}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 800)),
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(200)]
    edges_df = create_local_df(
        spark, [*edges, *edges[:9], (5000, 5000), (None, 1)], "a int, b int"
    )
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        set().union(*edges), edges
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 5000) as k"
    )
    lookup_df = checkpoint(
        skewed_df.groupBy("k")
        .agg(count("*").alias("size"), lit(1).alias("found"))
        .where("k < 2500")
    )
    by_partition = salted_join(skewed_df, lookup_df, ["k"], "id").groupBy(
        spark_partition_id()
    )
    _, row_counts, match_counts, _ = zip(
        *by_partition.agg(count("*"), count("found"), F.max("id")).collect()
    )
    assert (sum(row_counts), sum(match_counts)) == (3_000_000, 2_250_000) and max(
        row_counts
    ) < 1_200_000


def test_near_duplicate_job_matches_brute_force(spark, medium, texts):
    expected = [
        {
            "doc_id": key,
            "fingerprint": f"{helpers.simhash(texts[key]):016x}",
            "component_id": component_id,
        }
        for key, component_id in helpers.brute_force_simhash_clusters(texts).items()
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, medium), expected)


def test_keeps_one_row_per_cluster(spark, either_join):
    near_duplicates = [
        (key, f"{make_text(9, 900)} {make_text(key, 1 + key % 9)}")
        for key in range(100, 160)
    ]
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_ROWS, (50, make_text(4, 60).upper()), *near_duplicates]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    representative_ids = set(
        helpers.brute_force_simhash_clusters(dict(near_duplicates)).values()
    )
    assert deduplicated.dtypes == docs.dtypes and len(representative_ids) < 30
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated)) == sorted(
        [-(2**63), 1, 4, 5, 6, 7, 7, 50, *representative_ids]
    )


def test_handles_edge_cases(spark):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    actual = [
        row | {"fingerprint": row["fingerprint"] % 2**64}
        for row in collect_rows(find_near_duplicates(docs))
    ]
    expected = [
        {
            "doc_id": key,
            "fingerprint": helpers.simhash(text),
            "component_id": key if (text or "").strip() else 1,
        }
        for key, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)
    assert find_near_duplicates(docs.limit(0)).count() == 0
