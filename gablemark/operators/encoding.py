"""Ordinal encoding for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemark.operators.joins import join_lookup
from gablemark.operators.ordered_groups import OrderedGroups, row_number
from gablemark.storage.scratch import materialize


def encode_by_first_appearance(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], encode_null: bool
) -> DataFrame:
    """Add a zero-based ``<column>_encoded`` for each column, numbering values by first appearance in `order_by` order.

    Nulls are encoded like any other value if `encode_null` is set, and otherwise stay null. The distinct values of
    all columns are computed in one pass and materialized before the join, so `df` is not shuffled unless the
    mapping is too large to broadcast.
    """
    unpivoted_df = df.select(
        F.posexplode(F.array(*columns)).alias("_column", "_value"), *order_by
    )
    if not encode_null:
        unpivoted_df = unpivoted_df.filter(F.col("_value").isNotNull())
    first_seen = unpivoted_df.groupBy("_column", "_value").agg(
        F.min(F.struct(*order_by)).alias("_first")
    )
    distinct_values = materialize(first_seen.select("_column", "_value", "_first.*"))
    ranked_df = OrderedGroups(distinct_values, ["_column"], order_by).scan(
        distinct_values, _place=row_number()
    )
    for index, column in enumerate(columns):
        codes = ranked_df.filter(F.col("_column") == index).select(
            F.col("_value").alias(column),
            (F.col("_place") - 1).cast("int").alias(f"{column}_encoded"),
        )
        df = join_lookup(df, codes, [column])
    return df
