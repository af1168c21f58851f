"""Test the general-purpose operators against plain Python reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from sirena.operators import columns, ordering, profiling
from sirena.operators.components import connected_components
from sirena.operators.lookups import lookup_patterns
from sirena.operators.similarity import (
    edit_distance_join,
    find_fragment_candidates,
    find_single_edit_edges,
)
from sirena.operators.skew import with_group_stats
from sirena.session import settings_applied
from tests.support import assert_rows_equal


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small tables span several tasks, like large ones."""
    with settings_applied(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def words(count, seed, longest=8):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abñ", k=rng.randint(0, longest))) for _ in range(count)}
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_unions_match_columns_by_name_and_preserve_non_numeric_strings(spark):
    first_df = spark.createDataFrame(
        [(10150, "a", "x")], "code long, name string, `extra.1` string"
    )
    second_df = spark.createDataFrame([("b", "000nan")], "name string, code string")
    assert_rows_equal(
        columns.union_all_columns([first_df, second_df]),
        [("10150", "a", "x"), ("000nan", "b", None)],
    )
    assert_rows_equal(
        columns.union_common_columns([first_df, second_df]),
        [("10150", "a"), ("000nan", "b")],
    )


def test_drops_unnamed_columns_and_columns_with_nulls(spark):
    df = spark.createDataFrame(
        [("", 1, None, 2)], "name string, `Unnamed: 7` int, code string, _c8 int"
    )
    assert columns.drop_unnamed_columns(df).columns == ["name", "code"]
    assert columns.drop_columns_with_nulls(df).columns == ["name", "Unnamed: 7", "_c8"]


def test_sorting_puts_nulls_last_in_both_directions(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 2), (1, 3)], "a int, b int")
    assert ordering.sort_rows(df, ["a", "b"], descending=["b"]).collect() == [
        (1, 3),
        (1, 2),
        (1, None),
        (None, 1),
    ]


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, many_partitions
):
    rows = [(n * 37 % 11 if n % 3 else 5, n) for n in range(300)]
    df = spark.createDataFrame(rows, "key int, id int")
    assert ordering.add_row_number(df, ["key", "id"]).collect() == [
        (*row, n) for n, row in enumerate(sorted(rows), 1)
    ]
    totals = accumulate(amount for _, amount in sorted(rows))
    expected = [(*row, total) for row, total in zip(sorted(rows), totals)]
    assert_rows_equal(
        ordering.add_running_total(df, ["key", "id"], "id", "sum"), expected
    )


def test_quartiles_are_exact(spark, many_partitions):
    values = [n * n % 101 - 20 for n in range(203)]
    df = spark.createDataFrame(
        [(v, None, 4 if n == 0 else None) for n, v in enumerate(values)],
        "a int, b int, c int",
    )
    actual = profiling.describe(df).select("column_name", "p25", "p50", "p75")
    assert_rows_equal(
        actual,
        [
            ("a", *(sorted(values)[i] for i in (51, 101, 152))),
            ("b", None, None, None),
            ("c", 4, 4, 4),
        ],
    )


def test_group_stats_distribute_skewed_key_across_partitions(spark, many_partitions):
    df = spark.range(3000).select(
        "id", when(col("id") >= 2000, col("id") % 700).alias("key")
    )
    result = with_group_stats(
        df, ["key"], {"size": F.count("*")}, "id", having=col("size") > 1
    )
    actual = result.select("id", "size", spark_partition_id().alias("task")).collect()
    assert Counter(row.size for row in actual) == {2000: 2000, 2: 600}
    assert max(Counter(row.task for row in actual).values()) < 700


@pytest.mark.parametrize("shape", ["chain", "random", "star"])
def test_connected_components(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 120)
    edges = {
        "chain": list(zip(sorted(nodes), sorted(nodes)[1:])),
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)],
        "star": [(max(nodes), node) for node in nodes] * 2,
    }[shape]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        find_component_roots(edges),
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    names = [
        *words(150, seed=2, longest=9),
        *("x" * length for length in (*range(60, 67), 300, 301, 303)),
    ]
    df = spark.createDataFrame([(1, name) for name in names], "block int, name string")
    edges_df = find_single_edit_edges(df, ["block"], "name", id_column="name")
    actual = edges_df.select("a", "b").collect()
    assert all(edit_distance(a, b) <= 1 for a, b in actual)
    assert find_component_roots(actual) == find_component_roots(
        (a, b) for a in names for b in names if edit_distance(a, b) == 1
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, limit):
    left_rows, right_rows = (
        [(n % 2, word) for n, word in enumerate(words(120, seed, longest=11))]
        for seed in (3, 4)
    )
    left_df = spark.createDataFrame(left_rows, "block int, a string")
    right_df = spark.createDataFrame(right_rows, "block int, b string")
    pairs = [
        (a, b, edit_distance(a, b))
        for x, a in left_rows
        for y, b in right_rows
        if x == y
    ]
    actual = (
        edit_distance_join(left_df, right_df, ["block"], "a", "b", limit)
        .select("a", "b", "distance")
        .distinct()
    )
    assert_rows_equal(actual, [pair for pair in pairs if pair[2] <= limit])


def test_fragment_candidates_include_each_match_exactly_once(spark):
    names = words(80, seed=5)
    fragments = words(25, seed=6, longest=5)
    searches = [
        (n, [fragment, fragments[n // 3]]) for n, fragment in enumerate(fragments)
    ]
    candidates = find_fragment_candidates(
        spark.createDataFrame([(name,) for name in (*names, None)], "name string"),
        "name",
        spark.createDataFrame([*searches, (-1, [])], "id int, pieces array<string>"),
        "pieces",
    ).collect()
    assert_rows_equal(
        [
            (row.name, row.id)
            for row in candidates
            if all(fragment in row.name for fragment in row.pieces)
        ],
        [
            (name, n)
            for name in names
            for n, required in searches
            if all(fragment in name for fragment in required)
        ],
    )


def test_common_prefix_does_not_cause_cartesian_product(spark):
    names_df = spark.range(5000).selectExpr(
        "'SAN ' || upper(substr(md5(string(id)), 1, 7)) AS name", "id"
    )
    searches_df = names_df.filter("id < 500").selectExpr("array(name) AS pieces")
    assert (
        500
        <= find_fragment_candidates(names_df, "name", searches_df, "pieces").count()
        < 520
    )


def test_pattern_lookups(spark):
    names_df = spark.createDataFrame(
        [("EL CARMEN DEL RÍO",), ("Río Carmen",), (None,)], "name string"
    )
    assert lookup_patterns(names_df, "name", ["río", "carmen"]).count() == 2
    assert lookup_patterns(names_df, "name", ["carmen.*rio"]).count() == 0
    assert lookup_patterns(
        names_df, "name", ["carmen.*rio"], normalized=True
    ).collect() == [("EL CARMEN DEL RÍO",)]


@pytest.mark.parametrize("n", [1, 5])
def test_smallest_n_per_group_includes_nulls_and_duplicates(spark, many_partitions, n):
    groups = {
        "large": range(-300, 300),
        "small": [4, 9],
        "ties": [1] * 9 + [2],
        "blank": [None] * 7,
    }
    groups[None] = [None, 0, 0, *range(1, 200)]
    rows = [(name, value) for name, values in groups.items() for value in values]
    random.Random(n).shuffle(rows)
    actual = ordering.smallest_n_per_group(
        spark.createDataFrame(rows, "name string, value long"), ["name"], "value", n
    )
    assert_rows_equal(
        actual,
        [
            (name, value, rank)
            for name, values in groups.items()
            for rank, value in enumerate(values[:n], 1)
        ],
    )
