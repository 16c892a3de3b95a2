"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DecimalType, VarcharType

from stewardlake.operators.centres import Centroids, k_means
from stewardlake.operators.conform import conform_to_schema
from stewardlake.operators.distributions import Distribution
from stewardlake.operators.joins import get_new_rows, filter_by_batch_keys
from stewardlake.operators.keys import first_per_key, last_per_key
from stewardlake.operators.nearest import nearest
from stewardlake.operators.ordering import Sequences, number_rows, rank_rows
from stewardlake.operators.reachability import shortest_depths
from stewardlake.schemas import struct
from stewardlake.session import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    largest_partition_share,
    records,
    collect_sorted_tuples,
)


def test_row_numbers_are_consecutive(spark, either_plan):
    values = random.Random(0).sample(range(1000), 300)
    numbered_df = number_rows(
        create_df(spark, "n int", [(n,) for n in values]),
        [desc("n")],
        "place",
        total="total",
    )
    expected = [
        (row_number, n, 300)
        for row_number, n in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert collect_sorted_tuples(numbered_df, "place", "n", "total") == expected
    assert number_rows(create_df(spark, "n int", []), ["n"], "place").count() == 0


def test_number_rows_spreads_duplicate_sort_keys_across_partitions(spark, as_if_large):
    numbered_df = number_rows(
        spark.range(4000, numPartitions=16).selectExpr("id DIV 4000 AS same"),
        ["same"],
        "place",
    )
    assert collect_sorted_tuples(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 4001)
    ]
    assert largest_partition_share(numbered_df) < 0.4


def test_running_aggregates_carry_across_blocks(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + [None, "z"]), n, rng.choice([None] * 60 + ["x", "y"]))
        for n in range(400)
    ]
    sequences = Sequences.of(
        create_df(spark, "key string, n int, mark string", rng.sample(rows, 400)),
        ["key"],
        ["n"],
    )
    result_df = sequences.with_preceding(
        sums={"total": col("n")}, lasts={"last_mark": col("mark")}
    ).rows

    expected = []
    for key, n, mark in rows:
        preceding_rows = [row for row in rows[:n] if row[0] == key]
        marks = [None, *(row[2] for row in preceding_rows if row[2])]
        total = sum(row[1] for row in preceding_rows)
        expected.append(
            {"key": key, "n": n, "mark": mark, "total": total, "last_mark": marks[-1]}
        )
    assert_same_rows(result_df, expected)


def test_ties_share_a_rank_across_blocks(spark, either_plan):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 8 + [None]), n, rng.choice([1, 2, 2, 2, 2, 3]))
        for n in range(300)
    ]
    ranked_df = rank_rows(
        create_df(spark, "key string, n int, score int", rows),
        ["key"],
        col("score"),
        "n",
        "rank",
    )
    expected = [
        (n, 1 + sum(k == key and other_score < score for k, _, other_score in rows))
        for key, n, score in rows
    ]
    assert collect_sorted_tuples(ranked_df, "n", "rank") == expected


def test_hot_key_is_split_across_all_blocks(spark, as_if_large):
    sequences = Sequences.of(
        spark.range(4000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    block_sizes = [
        row["count"] for row in sequences.blocks.groupBy("_block").count().collect()
    ]
    assert len(block_sizes) == 4 and max(block_sizes) < 1500


def test_distribution_summary_matches_numpy(spark, either_plan):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.normal(1e9, 1, 500),
        None: rng.integers(0, 4, 41),
        "pair": [1, 4],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("no values", None)]
    summary_df = Distribution(
        create_df(spark, "key string, x double", rows), ["key"], "x"
    ).summary()
    stats_by_key = {row.pop("key"): list(row.values()) for row in records(summary_df)}
    assert stats_by_key.keys() == groups.keys()
    for key, values in groups.items():
        assert stats_by_key[key][:3] == pytest.approx(
            [len(values), np.mean(values), np.std(values, ddof=1)], rel=1e-9
        )
        assert stats_by_key[key][3:] == pytest.approx(
            np.percentile(values, [0, 25, 50, 75, 100]), rel=1e-15
        )


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = create_df(
        spark,
        "key string, at int, a string, b string",
        [("k", 1, "old", None), ("k", 2, None, "new")] * 2,
    )
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["at"])) == [
        ("k", 2, None, "new")
    ]
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["at"])) == [
        ("k", 1, "old", None)
    ]


def test_anti_and_semi_joins_between_batch_and_stored_table(spark, either_plan):
    stored_df = spark.range(10)
    batch_df = spark.range(8, 12)
    assert collect_sorted_tuples(get_new_rows(batch_df, stored_df, ["id"])) == [
        (10,),
        (11,),
    ]
    assert collect_sorted_tuples(
        filter_by_batch_keys(stored_df, batch_df.union(batch_df), ["id"])
    ) == [(8,), (9,)]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_overflow_check_matches_decimal_cast(spark, kind):
    boundary = np.float32(999.995) if kind == "float" else 999.995
    boundary_values = [
        float(np.nextafter(boundary, 0)),
        float(boundary),
        float(np.nextafter(boundary, 2000)),
    ]
    values = [
        *boundary_values,
        *(-value for value in boundary_values),
        0.0,
        1e30,
        float("nan"),
        float("-inf"),
    ]
    conformed_df = conform_to_schema(
        create_df(spark, f"kg {kind}", [(value,) for value in values]),
        struct(kg=DecimalType(5, 2)),
    )
    assert set(
        collect_sorted_tuples(conformed_df.selectExpr("kg IS NULL", "reject_reason"))
    ) == {(False, None), (True, "kg: overflow")}


def test_conform_rounds_half_away_from_zero_and_reports_all_violations(spark):
    rows = [
        ("ab", 0.33),
        ("💊💊", 0.5),
        (None, -2.5),
        ("a", 99.49),
        ("abc", 99.5),
        ("ab ", None),
    ]
    conformed_df = conform_to_schema(
        create_df(spark, "code string, dose float", rows),
        struct(code=VarcharType(2), dose=DecimalType(2)),
    )
    assert [tuple(row.values()) for row in records(conformed_df)] == [
        ("ab", Decimal(0), None, None),
        ("💊💊", Decimal(1), None, None),
        (None, Decimal(-3), None, None),
        ("a", Decimal(99), None, None),
        ("abc", None, "code: too_long; dose: overflow", '{"code":"abc","dose":99.5}'),
        ("ab ", None, "code: too_long", '{"code":"ab "}'),
    ]


@pytest.mark.parametrize("block_rows", [1000, 7], ids=["broadcast", "block pairs"])
def test_nearest_neighbours_match_brute_force(spark, configure, block_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(180, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    # These vectors are too similar to rank in single precision, so only exact rescoring orders them correctly.
    vectors[1::9] = vectors[1] + rng.normal(size=(20, 16)) * 1e-4
    point_groups = [["all", "hot"], ["all", "hot"], ["all", "rare"], ["all"]]
    probe_groups = [["all"], ["hot", "rare"], ["unknown"], ["rare"], ["all"], [], None]
    points = [
        (f"p{n}", vector.tolist(), point_groups[n % 4])
        for n, vector in enumerate(vectors)
    ]
    probes = [
        (n, vectors[n].tolist(), 1 + n % 10, probe_groups[n % 7]) for n in range(30)
    ]
    invalid_vectors = [None, [0.0] * 16, [1.0] * 3, [float("nan")] * 16]

    neighbours_df = nearest(
        create_df(
            spark,
            "probe_id long, embedding array<float>, k int, groups array<string>",
            probes
            + [
                (100 + n, vector, 3, ["all"])
                for n, vector in enumerate(invalid_vectors)
            ],
        ),
        create_df(
            spark,
            "point_id string, embedding array<float>, groups array<string>",
            points
            + [
                (f"a{n}", vector, ["all", "hot"])
                for n, vector in enumerate(invalid_vectors)
            ],
        ).coalesce(1),
        max_k=10,
        dimensions=16,
        block_rows=block_rows,
    )

    def rank_by_similarity(probe_vector, search_groups):
        candidates = (
            (point_id, embedding)
            for point_id, embedding, groups in points
            if set(groups) & set(search_groups or [])
        )
        return sorted(
            (-np.dot(probe_vector, embedding) / np.linalg.norm(embedding), point_id)
            for point_id, embedding in candidates
        )

    expected = [
        {"probe_id": probe_id, "rank": rank, "point_id": point_id}
        for probe_id, vector, k, search_groups in probes
        for rank, (_, point_id) in enumerate(
            rank_by_similarity(vector, search_groups)[:k], start=1
        )
    ]
    assert ("CoGroups" in get_executed_plan(neighbours_df)) == (block_rows == 7)
    assert_same_rows(neighbours_df.drop("k", "cosine"), expected)


@pytest.mark.parametrize(
    "budget", [10_000_000, 100, -1], ids=["in tasks", "mixed", "by joins"]
)
def test_shortest_depths(spark, configure, budget):
    configure({"spark.sql.autoBroadcastJoinThreshold": budget})
    chain_edges = [("long", f"n{n}", f"n{n + 1}") for n in range(7)] + [
        ("long", f"n{n}", "n0") for n in range(8)
    ]
    fan_out_edges = [("long", "n0", f"leaf{n}") for n in range(20)] + [
        ("long", "leaf3", "n3"),
        ("long", "island", "n1"),
    ]
    edges_df = create_df(
        spark,
        "graph string, source string, node string",
        chain_edges + fan_out_edges * 2 + [("short", "n0", "n7")],
    )
    seeds_df = create_df(
        spark,
        "graph string, node string",
        [("long", "n0"), ("long", "n0"), ("short", "n0"), ("bare", "n0")],
    )
    expected = [("long", f"n{n}", n - (n >= 3)) for n in range(8)] + [
        ("long", f"leaf{n}", 1) for n in range(20)
    ]
    expected += [("short", "n0", 0), ("short", "n7", 1), ("bare", "n0", 0)]
    assert collect_sorted_tuples(shortest_depths(seeds_df, edges_df)) == sorted(
        expected
    )


def test_k_means_recovers_true_clusters_regardless_of_vector_norm(spark):
    rng = np.random.default_rng(4)
    true_centroids = rng.normal(size=(5, 32))
    rows = [
        (
            n % 5,
            (
                (true_centroids[n % 5] + rng.normal(size=32) / 4) * 10.0 ** (n % 7)
            ).tolist(),
        )
        for n in range(300)
    ]
    vectors_df = materialize(
        create_df(spark, "planted int, embedding array<float>", rows)
    )
    centroids = Centroids.from_table(
        k_means(vectors_df, 5, 32, max_steps=10, tolerance=0).means.to_table(), 32
    )
    label_pairs = collect_sorted_tuples(
        vectors_df.select("planted", centroids.closest(col("embedding"))).distinct()
    )
    assert len(label_pairs) == len({cluster_id for _, cluster_id in label_pairs}) == 5


def test_k_means_with_fewer_distinct_directions_than_clusters(spark):
    vectors_df = create_df(
        spark,
        "embedding array<float>",
        [([1.0, 0.0],), ([3.0, 0.0],), ([0.0, 1.0],)] * 20,
    )
    assert k_means(vectors_df, 8, 2, max_steps=10, tolerance=0).means.count == 2
