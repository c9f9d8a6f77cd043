from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows, collect_sorted_rows
from tremorlake.limits import BROADCAST_BYTES
from tremorlake.operators.first_come import (
    deduplicate_conflicts,
    resolve_claims_in_order,
)
from tremorlake.operators.graphs import connected_components, find_roots
from tremorlake.operators.lookup import SparseLookup, can_broadcast, join_lookup
from tremorlake.operators.membership import BloomFilter, prefilter_by_keys
from tremorlake.operators.ordering import add_row_numbers, with_neighbours
from tremorlake.operators.quantiles import Quantile, aggregate_with_quantiles
from tremorlake.sources import scratch
from tremorlake.sources.frames import create_local_df


def table(spark, schema_ddl: str, rows):
    return create_local_df(spark, StructType.fromDDL(schema_ddl), rows)


def test_broadcast_size_check_includes_nested_strings(spark, configure):
    configure(BROADCAST_BYTES.key, 1000)
    assert can_broadcast(
        spark.range(3).selectExpr(
            "array(named_struct('text', repeat('x', 10))) AS nested"
        )
    )
    assert not can_broadcast(
        spark.range(3).selectExpr(
            "array(named_struct('text', repeat('x', 400))) AS nested"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, any_limits, how):
    df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [0, 100])
def test_sparse_lookup_matches_standard_join(spark, tight_limits, how, keys):
    df = spark.range(900).selectExpr(
        "map('id', id) AS tags", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(keys).selectExpr(
        "nullif(int(id div 2), 4) AS key", "-id AS value"
    )
    actual_df = SparseLookup(lookup_df, ["key"]).join(df, how)
    expected_df = df.join(lookup_df, "key", how)
    scalar_cols = {"tags": col("tags")["id"]}
    assert_same_rows(
        actual_df.withColumns(scalar_cols),
        collect_sorted_rows(expected_df.withColumns(scalar_cols)),
    )


def test_bloom_filter_splits_rows_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 20)
    candidates_df, rejected_df = BloomFilter(keys_df, xxhash64("id"), 5000).split(
        spark.range(100_000)
    )
    assert (
        5000 <= candidates_df.count() < 8000
        and candidates_df.count() + rejected_df.count() == 100_000
    )
    assert rejected_df.join(keys_df, "id").isEmpty()


def test_lookup_distributes_hot_key_across_partitions(spark, tight_limits, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(2000).selectExpr("id", "if(id < 1900, 0, id) AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("id"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1200


def test_lookup_distributes_identical_rows_across_partitions(
    spark, tight_limits, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(0, 10_000, numPartitions=20).selectExpr("id div 10000 AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("key"))
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 10_000
    assert max(size for _, size in partition_sizes) <= 5000


def test_lookup_salts_all_hot_keys(spark, tight_limits, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(1500 * 320).selectExpr("id", "id % 1500 AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        joined_df.groupBy("key")
        .agg(count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
        .count()
        == 1500
    )


def test_row_numbers_are_consecutive_across_partitions(spark, any_limits):
    rows = [(i % 3, f"id {i}") for i in range(200)]
    numbered_df = add_row_numbers(
        table(spark, "time int, id string", rows), ["time", "id"], "number"
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )


def test_neighbours_in_small_and_oversized_groups(spark, any_limits):
    rows = sorted(
        (group, 3 * i)
        for group, size in enumerate([1, 20, 21, 99, 2])
        for i in range(size)
    )
    expected = []
    for group, group_rows in groupby(rows, key=lambda row: row[0]):
        values = [None, *(value for _, value in group_rows), None]
        expected += [
            (group, values[n], n, values[n - 1], values[n + 1])
            for n in range(1, len(values) - 1)
        ]
    actual_df = with_neighbours(
        table(spark, "g int, v int", rows), ["g"], ["v"], carry=["v"]
    )
    assert_same_rows(
        actual_df.selectExpr(
            "g", "v", "position", "previous.v AS before", "next.v AS after"
        ),
        expected,
    )


def test_quantiles_are_exact_across_distributions(spark, any_limits):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "equal": [2.5] * 60,
        "two heaps": [0.0] * 40 + [1.0] * 40,
        "uniform": [rng.uniform(-5, 5) for _ in range(151)],
        "needle": [1 + rng.random() * 1e-6 for _ in range(100)]
        + [-1.7e308, 1.7e308, 1e6],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    quantiles = {
        f"q{percent}": Quantile("value", percent / 100) for percent in (0, 50, 90, 100)
    }
    actual_df = aggregate_with_quantiles(
        table(spark, "name string, value double", rows),
        ["name"],
        quantiles,
        count("value"),
    )
    expected = [
        (name, len(values), *np.quantile(values, [0, 0.5, 0.9, 1]).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        actual_df, [*expected, ("none", 0, None, None, None, None)], tolerance=1e-14
    )


def test_connected_components_of_chain_star_and_pairs(spark, any_limits):
    chain = random.Random(5).sample(range(120), 120)
    pairs = [(node, node + 1) for node in range(2000, 2040, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1060)),
        *pairs,
        *pairs,
        (5, 5),
    ]
    components: dict[int, set[int]] = {}
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        components.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in components.items())
    assert sorted(map(sorted, components.values())) == [
        [-1, *range(1000, 1060)],
        list(range(120)),
        *map(list, pairs),
    ]


def test_connected_components_cleans_up_intermediate_tables(
    spark, tight_limits, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    labels_df = connected_components(
        spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    )
    staged_dfs = [spark.read.parquet(str(path)) for path in tmp_path.iterdir()]
    assert [df.count() for df in staged_dfs if "_salts" not in df.columns] == [
        labels_df.count()
    ]


def test_staged_result_is_readable_after_intermediate_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result_df = scratch.stage_result(
        spark, lambda: scratch.stage(spark.range(10)).filter("id < 3")
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert result_df.count() == 3


def test_find_roots_returns_root_and_depth(spark, any_limits):
    chain = [(f"n{depth}", f"n{depth - 1}", "n0", depth) for depth in range(1, 40)]
    leaves = [(f"leaf {i}", "n3", "n0", 4) for i in range(50)] + [
        ("other", "root", "root", 1)
    ]
    edges_df = table(
        spark, "id string, parent_id string", [row[:2] for row in chain + leaves]
    )
    assert_same_rows(find_roots(edges_df), chain + leaves)


def test_claim_resolution_matches_sequential_greedy_allocation(spark, any_limits):
    rng = random.Random(7)
    requests = {
        request_id: set(rng.sample(range(200), 45 if request_id in (0, 9) else 3))
        for request_id in range(30)
    }
    claimed_keys, expected = set(), []
    for request_id, keys in requests.items():
        if not keys & claimed_keys:
            claimed_keys |= keys
            expected.append((request_id,))
    keys = table(
        spark,
        "turn int, claim int",
        [(request_id, key) for request_id in requests for key in requests[request_id]],
    )
    assert_same_rows(resolve_claims_in_order(keys, ["turn"]), expected)


def test_deduplicates_conflicts_with_identical_claimants(spark):
    claims_df = spark.range(10_000).selectExpr(
        "explode(array(0, 1 + int(id % 2))) AS turn", "id AS claim"
    )
    assert_same_rows(
        deduplicate_conflicts(claims_df, ["turn"]), [(0, 0), (1, 0), (0, 1), (2, 1)]
    )


def test_prefilter_keeps_all_batch_keys_with_few_false_positives(spark):
    existing_df = spark.range(200_000).selectExpr("string(id) AS id")
    batch_df = existing_df.filter("id % 100 = 0").union(
        spark.sql("SELECT string(NULL)")
    )
    candidate_ids = {
        row.id for row in prefilter_by_keys(existing_df, batch_df, "id").collect()
    }
    assert (
        candidate_ids >= {str(i) for i in range(0, 200_000, 100)}
        and len(candidate_ids) < 2010
    )
