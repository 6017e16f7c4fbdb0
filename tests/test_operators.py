"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gablemark.operators import ordered_groups
from gablemark.operators.aggregates import (
    aggregate_with_quantiles,
    row_count,
    aggregate_grouping_sets,
)
from gablemark.operators.balancing import fit_balanced_rates
from gablemark.operators.components import connected_components
from gablemark.operators.joins import (
    broadcast_or_salt,
    match_fragments,
    join_lookup,
    salted_join,
)
from gablemark.operators.least_squares import fit_least_squares
from gablemark.operators.ordered_groups import (
    OrderedGroups,
    preceding_max,
    next_value,
    previous_value,
    running_sum,
)
from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, setting, values


def make_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate (key, position, value) rows with two hot keys and long runs of null values."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 20 + [f"cold{number}" for number in range(40)]
    return [
        (rng.choice(keys), n, None if n // 50 % 2 else rng.randrange(20))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 1_000_000])
def test_scan_results_are_independent_of_slice_size(spark, slice_rows):
    data = make_skewed_rows(600)
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            prior_values = [value for *_, value in group[:index] if value is not None]
            next_position = group[index + 1][1] if index + 1 < len(group) else None
            total = sum(position for _, position, _ in group[: index + 1])
            expected.append(
                (
                    *row,
                    prior_values[-1] if prior_values else None,
                    max(prior_values, default=None),
                    next_position,
                    total,
                )
            )

    df = create_small_dataframe(
        spark, data, "key string, position int, value int"
    ).repartition(3)
    with setting(spark, ordered_groups.SLICE_ROWS_SETTING, str(slice_rows)):
        groups = OrderedGroups(df, ["key"], ["position"])
    value = F.col("value")
    position = F.col("position")
    scans = {
        "a": previous_value(value),
        "b": preceding_max(value),
        "c": next_value(position),
        "d": running_sum(position),
    }
    assert groups.any_large == (slice_rows < len(data))
    assert_same_rows(groups.scan(df, **scans), expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )
    with (
        setting(spark, ordered_groups.SLICE_ROWS_SETTING, "2000"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        numbered_df = OrderedGroups(df, ["key"], ["id"]).scan(
            df, place=ordered_groups.row_number()
        )
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("place"))
            .collect()
        )
    assert max(max_row_number for *_, max_row_number in partition_stats) == 200_000
    assert max(size for _, size, _ in partition_stats) < 60_000


def test_lookup_join_on_group_totals_uses_skew_join(spark):
    df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id"))
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
    ):
        total_df = join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("count"), F.max("id")
        )
        assert total_df.collect()[0][0] == 196_000**2 + 4_000
    assert "skew=true" in get_executed_plan(total_df)


@pytest.mark.parametrize("slice_rows", [1, 30, 1_000_000])
def test_quantiles_are_exact_for_groups_of_any_size(spark, slice_rows):
    data = make_skewed_rows(500)
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    groups = defaultdict(list)
    for key, _, value in data:
        groups[key].append(value)
    expected = []
    for key, group in groups.items():
        non_null = [value for value in group if value is not None]
        expected.append(
            (
                key,
                len(group),
                *(
                    np.quantile(non_null, q) if non_null else None
                    for q in quantiles.values()
                ),
            )
        )

    df = create_small_dataframe(spark, data, "key string, position int, value int")
    with setting(spark, ordered_groups.SLICE_ROWS_SETTING, str(slice_rows)):
        assert_same_rows(
            aggregate_with_quantiles(
                df, ["key"], F.col("value"), quantiles, F.count("*")
            ),
            expected,
        )


def test_grouping_sets_distinguish_null_keys_and_always_include_grand_total(spark):
    df = create_small_dataframe(spark, [("a",), (None,), (None,)], "key string")
    grouping_sets = {"each": ["key"], "all": []}
    assert values(aggregate_grouping_sets(df, grouping_sets, row_count())) == [
        ("all", None, 3),
        ("each", None, 2),
        ("each", "a", 1),
    ]
    assert values(aggregate_grouping_sets(df.limit(0), grouping_sets, row_count())) == [
        ("all", None, 0)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 1000)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 2000))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "one int, other int")
        ),
        expected,
    )


def test_fragment_matching_equals_brute_force_comparison(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("a🏠\\\n", repeat=size)
    ]
    fragments = [
        "".join(chars) for size in range(5) for chars in product("a🏠\\%_", repeat=size)
    ]
    patterns = {
        f: re.compile(re.escape(f).replace("%", ".*").replace("_", "."), re.DOTALL)
        for f in fragments
    }
    matches_df = match_fragments(
        create_small_dataframe(spark, zip(texts * 2), "text string"),
        create_small_dataframe(spark, zip(fragments), "fragment string"),
    )
    assert values(matches_df) == sorted(
        (text, f) for text in texts for f in fragments if patterns[f].search(text)
    )


def test_balanced_rates_match_marginal_totals_and_are_multiplicative(spark):
    rng = random.Random(0)
    cells = [
        (city, kind, 20 + rng.random(), 50 + 9 * rng.random())
        for city in "abc"
        for kind in ("x", None)
    ]
    df = create_small_dataframe(
        spark, cells, "city string, kind string, exposure double, total double"
    )
    rates = dict(
        ((c.city, c.kind), c.rate)
        for c in fit_balanced_rates(df, "city", ["kind"]).collect()
    )
    for level in ("a", "b", "c", "x", None):
        residuals = (
            rates[city, kind] * exposure - total
            for city, kind, exposure, total in cells
            if level in (city, kind)
        )
        assert sum(residuals) == pytest.approx(0, abs=1e-6)
    assert rates["a", "x"] * rates["b", None] == pytest.approx(
        rates["b", "x"] * rates["a", None]
    )


def test_balancing_recovers_rates_for_high_cardinality_factor(spark):
    cells = [
        (city, kind, 2.0, 2.0 * city * (1 + kind % 7))
        for city in (1, 2, 3)
        for kind in range(3000)
        if kind % 4 != city
    ]
    rates_df = fit_balanced_rates(
        create_small_dataframe(
            spark, cells, "city int, kind int, exposure double, total double"
        ),
        "city",
        ["kind"],
    )
    assert [rate for *_, rate in values(rates_df)] == pytest.approx(
        [total / 2 for *_, total in cells]
    )


def test_balancing_handles_sparse_cells_with_widely_varying_rates(spark):
    cells = [
        ("a", "x", 20.0, 5e6),
        ("a", "y", 1000.0, 5e4),
        ("b", "y", 20.0, 5e6),
        ("b", "z", 1000.0, 5e4),
    ]
    df = create_small_dataframe(
        spark, cells, "city string, kind string, exposure double, total double"
    )
    rates = values(fit_balanced_rates(df, "city", ["kind"]), "rate")
    assert rates == pytest.approx([50, 50, 250_000, 250_000])


def test_weighted_least_squares_handles_collinear_terms(spark):
    data = [(float(x), 3 + 2 * x + (-1) ** x / 2, 1.0 + x % 3) for x in range(20)]
    df = create_small_dataframe(spark, data, "x double, y double, weight double")
    terms = {
        "one": F.lit(1),
        "x": F.col("x"),
        "twice_x": 2 * F.col("x"),
        "zero": F.lit(0),
    }
    coefficients = fit_least_squares(
        df, terms, F.col("y"), F.col("weight")
    ).coefficients

    x, y, weight = np.array(data).T
    slope = coefficients["x"] + 2 * coefficients["twice_x"]
    assert [slope, coefficients["one"]] == pytest.approx(
        np.polyfit(x, y, 1, w=np.sqrt(weight))
    )
    assert fit_least_squares(df.limit(0), terms, F.col("y")) == ({}, 0)


@pytest.mark.parametrize("join", [salted_join, broadcast_or_salt])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how, join):
    df = create_small_dataframe(
        spark, [(n, (0, 0, n, None)[n % 4]) for n in range(400)], "id int, key int"
    )
    lookup_df = create_small_dataframe(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key int, value string"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            joined_df = join(df.repartition(2), lookup_df, ["key"], "id", how)
            actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in actual], df.join(lookup_df, "key", how))
    assert len({row.task for row in actual if row.key == 0}) > 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("1k", False)])
def test_table_is_broadcast_only_within_threshold(spark, limit, is_broadcast):
    lookup_df = materialize(spark.range(5000).selectExpr("id AS key", "-id AS value"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        joined_df = broadcast_or_salt(
            spark.range(10**9).withColumn("key", F.col("id") % 3),
            lookup_df,
            ["key"],
            "id",
        )
        plan = get_executed_plan(joined_df)
    assert ("BroadcastExchange" in plan, "Exchange hashpartitioning" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
