"""Aggregations with subtotals and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemark.operators.joins import join_lookup
from gablemark.operators.ordered_groups import OrderedGroups, running_sum
from gablemark.storage.scratch import materialize

_IS_INPUT = "_is_input"


def row_count() -> Column:
    """Count input rows only. Use instead of ``count("*")`` with `aggregate_grouping_sets`."""
    return F.count(_IS_INPUT)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append one all-null row so that the grand total group exists even for empty input."""
    null_row = df.sparkSession.sql(f"SELECT CAST(NULL AS boolean) AS {_IS_INPUT}")
    return df.withColumn(_IS_INPUT, F.lit(True)).unionByName(
        null_row, allowMissingColumns=True
    )


def aggregate_grouping_sets(
    df: DataFrame, scopes: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate several grouping sets in one pass. `scopes` maps each set's name to its grouping columns.

    The result has the set's name in `scope`, and null in the keys outside that set. Unlike in Spark, an empty
    grouping set produces a row even for empty input. This relies on appending one all-null row, which the
    measures must ignore; count rows with `row_count`.
    """
    keys = list(
        dict.fromkeys(key for scope_keys in scopes.values() for key in scope_keys)
    )

    def grouping_id(scope_keys: Sequence[str]) -> int:
        return sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in scope_keys
        )

    level = F.col("_level")
    scope = F.coalesce(
        *(
            F.when(level == grouping_id(columns), name)
            for name, columns in scopes.items()
        )
    )
    return (
        with_null_row(df)
        .groupingSets([list(scope_keys) for scope_keys in scopes.values()], *keys)
        .agg(*measures, F.grouping_id().alias("_level"), row_count().alias("_rows"))
        .filter((F.col("_rows") > 0) | (level == grouping_id([])))
        .select(scope.alias("scope"), "*")
        .drop("_level", "_rows")
    )


def aggregate_with_total(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate by the non-null `key`, always adding a grand total row in which `key` is null."""
    return aggregate_grouping_sets(df, {"each": [key], "all": []}, *measures).drop(
        "scope"
    )


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    *measures: Column,
) -> DataFrame:
    """Compute ``groupBy(keys).agg(measures)`` plus exact, linearly interpolated quantiles of the non-null `value`.

    Spark's `percentile` would hold all values of a group in one task's memory. Instead, small groups are ranked
    with a window that shares its shuffle with the measures. Large groups are pre-aggregated to a count per value,
    and then ranked one slice at a time.
    """
    df = df.withColumn("_value", value.cast("double"))
    groups = OrderedGroups(df, keys, ["_value"])
    quantile_exprs = [
        _quantile(fraction).alias(name) for name, fraction in quantiles.items()
    ]

    window = Window.partitionBy(*keys).orderBy("_value")
    ranks = {
        "_reached": F.count("_value").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "_size": F.count("_value").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    small_group_stats = (
        df.filter(~groups.is_large())
        .withColumns(ranks)
        .groupBy(*keys)
        .agg(*measures, *quantile_exprs)
    )
    if not groups.any_large:
        return small_group_stats

    large_groups_df = df.filter(groups.is_large())
    counts = materialize(
        large_groups_df.groupBy(*keys, "_value").agg(F.count("_value").alias("_count"))
    )
    # Safe to broadcast: there is one row per large group, and OrderedGroups bounds their number.
    sizes = F.broadcast(counts.groupBy(*keys).agg(F.sum("_count").alias("_size")))
    ranked_df = join_lookup(
        groups.scan(counts, _reached=running_sum(F.col("_count"))), sizes, keys
    )
    large_group_stats = ranked_df.groupBy(*keys).agg(*quantile_exprs)
    if measures:
        large_group_stats = join_lookup(
            large_groups_df.groupBy(*keys).agg(*measures), large_group_stats, keys
        )
    return small_group_stats.unionByName(large_group_stats)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group from a frequency table of non-null values. `counts` is read twice."""
    counts = counts.select(
        *keys, F.col(value_column).cast("double").alias("_value"), count_column
    )
    ranked_df = OrderedGroups(counts, keys, ["_value"]).scan(
        counts, _reached=running_sum(F.col(count_column))
    )
    joined_df = join_lookup(
        ranked_df, counts.groupBy(*keys).agg(F.sum(count_column).alias("_size")), keys
    )
    return joined_df.groupBy(*keys).agg(
        *(_quantile(fraction).alias(name) for name, fraction in quantiles.items())
    )


def _quantile(fraction: float) -> Column:
    """Build an interpolated quantile aggregate from the group size (`_size`) and cumulative count (`_reached`)."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_reached") > position, F.col("_value")))

    position = (F.col("_size") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.min(position - F.floor(position))
