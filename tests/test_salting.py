"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import count, raise_error

from stewardlake.operators.reachability import edges_to_unvisited_nodes
from stewardlake.operators.salting import hot_keys, salted_join
from stewardlake.sources.skew import SkewProfile
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    collect_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    keys = (
        ["hot"] * 9
        + ["copied"] * 2
        + ["both"] * 5
        + ["plain", "dangling", "hot and dangling", None, None]
    )
    return create_df(
        spark, "key string, id int", [(key, n // 2) for n, key in enumerate(keys)]
    ).repartition(3, "id")


@pytest.fixture
def lookup(spark):
    keys = ["hot", "plain", "unused", None] + ["copied"] * 7 + ["both"] * 3
    return create_df(
        spark, "key string, payload int", zip(keys, range(len(keys)))
    ).repartition(2, "payload")


HOT_KEYS = {"hot": 4, "both": 3, "hot and dangling": 2, None: 5}
DUPLICATE_KEYS = {"copied": 6, "both": 2, None: 3}


@pytest.mark.parametrize(
    ("how", "hot", "repeated"),
    [
        ("inner", HOT_KEYS, None),
        ("left", HOT_KEYS, None),
        ("left_semi", HOT_KEYS, None),
        ("left_anti", HOT_KEYS, None),
        ("left", {None: 5}, None),
        ("left", {}, DUPLICATE_KEYS),
        ("inner", HOT_KEYS, DUPLICATE_KEYS),
        ("left", HOT_KEYS, DUPLICATE_KEYS),
    ],
)
def test_salted_join_matches_unsalted_join(rows, lookup, how, hot, repeated):
    joined_df = salted_join(
        rows, lookup, "key", how, hot=hot, repeated=repeated, row_id="id"
    )
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_semi_join_rejects_left_side_replication(rows, lookup):
    with pytest.raises(ValueError, match="repeats"):
        salted_join(rows, lookup, "key", "left_semi", repeated=DUPLICATE_KEYS)


@pytest.mark.parametrize("hot_value", ["-1", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, hot_value):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id", f"if(id % 3 = 0, {hot_value}, id) AS key"
    )
    lookup_df = spark.range(-1, 150_000).selectExpr("id AS key", "id AS payload")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.45
    assert (
        largest_partition_share(salted_join(df, lookup_df, "key", "left", row_id="id"))
        < 0.33
    )


def test_duplicate_lookup_key_is_distributed_across_partitions(spark, as_if_large):
    lookup_df = spark.range(150_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "'same' AS payload"
    )
    df = create_df(spark, "key long", [(-1,), (-1,), (1,), (3,), (None,)])
    duplicate_keys = hot_keys(lookup_df, "key")
    assert list(duplicate_keys) == [-1]
    joined_df = salted_join(df, lookup_df, "key", "left", repeated=duplicate_keys)
    assert collect_sorted_tuples(
        joined_df.groupBy("key").agg(count("*"), count("payload"))
    ) == [
        (None, 1, 0),
        (-1, 100_000, 100_000),
        (1, 1, 1),
        (3, 1, 0),
    ]
    assert largest_partition_share(joined_df) < 0.6


def test_edges_to_high_in_degree_node_are_distributed_across_partitions(
    spark, as_if_large
):
    target_expr = "if(id % 3 = 0, 'menu', string(id)) AS node"
    edges = spark.range(150_000, numPartitions=1).selectExpr(
        "'site' AS graph", "string(id) AS source", target_expr
    )
    remaining_edges = edges_to_unvisited_nodes(
        edges,
        create_df(
            spark, "graph string, node string", [("site", "1"), ("other", "menu")]
        ),
    )
    assert (
        remaining_edges.count() == 149_999
        and largest_partition_share(remaining_edges) < 0.33
    )


def test_hot_key_detection_skips_sampling_for_small_table(spark):
    failing_df = spark.range(10).select(
        raise_error("sampled").cast("string").alias("key")
    )
    assert hot_keys(failing_df, "key") == {}


def test_skew_profile_propagates_patient_skew_to_unit(spark, as_if_large):
    patient_id_expr = (
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN 'unregistered' ELSE string(id) END"
    )
    treatments = spark.range(150_000).selectExpr(f"{patient_id_expr} AS outpatient_id")
    patients = create_df(
        spark, "outpatients", [{"id": "busy", "unit_registration_id": "small unit"}] * 2
    )
    skew = SkewProfile(
        treatments,
        patients,
        create_df(spark, "unit_registrations", []),
        create_df(spark, "surveys", []),
    )
    skew.sample_all()
    assert skew.patients_of_treatments.keys() == {"busy", "unregistered"}
    assert (skew.units_of_patients, skew.units_of_treatments.keys()) == (
        {},
        {"small unit", None},
    )
