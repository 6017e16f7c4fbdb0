"""Ordered scans (previous value, running sum and so on) over groups that may be too large for one task.

A window function processes each group in a single task. This module samples the input to detect skewed groups and
range-partitions them into slices. The window then runs per slice, and one summary row per slice propagates the
scan's state across slice boundaries. If no group is skewed, a plain window is used.

Sampling only determines the slice boundaries. Results are exact for any sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gablemark.functions.json_values import JSON_TIMESTAMP_OPTIONS
from gablemark.operators.joins import join_lookup

# Session config key and default for the target rows per slice. Slices grow beyond the target to keep their number
# within MAX_SLICES, which bounds the data that this module collects or broadcasts.
SLICE_ROWS_SETTING = "spark.gablemark.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
MAX_SLICES = 16_384

# Inputs smaller than this many slices are not worth splitting.
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the value in the group's next row. `value` must not be null."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum value in the group's preceding rows."""
    return Scan(
        within=lambda window: F.max(value).over(_preceding_rows(window)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        combine=F.greatest,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum, including the current row. `value` must not be null."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


class OrderedGroups:
    """Skew-aware windows over `df`, partitioned by `keys` and sorted ascending by `order_by`. Null is a valid key.

    The constructor reads the key and sort columns of `df` once. The instance can then scan any DataFrame with
    those columns. Rows that tie on `order_by` share a slice, so drop or aggregate duplicates first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)
        sort_keys_df = df.select(*self.keys, *self.order)
        self._position_type = sort_keys_df.schema
        self._cuts = self._choose_cuts(sort_keys_df)

    @property
    def any_large(self) -> bool:
        return bool(self._cuts)

    def is_large(self) -> Column:
        """Return whether each row belongs to a skewed group that is split into slices."""
        return self._group_hash().isin(
            sorted({bound.group_hash for bound in self._cuts})
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for dropping or merging duplicates before a scan.

        If no group is skewed, repartition by the group keys so that both steps share one shuffle.
        Otherwise keep the partitioning, so that map-side aggregation reduces duplicates before any shuffle.
        """
        return df if self.any_large else df.repartition(*self.keys)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one new column per scan."""
        if not self.any_large:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: scan.within(group_window) for name, scan in scans.items()}
            )

        sliced = df.withColumn("_slice", F.when(self.is_large(), self._slice_number()))
        slice_key = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_states = (
            sliced.filter(self.is_large())
            .groupBy(*slice_key)
            .agg(
                *(
                    scan.summary(F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(
                *slice_key,
                *(
                    scan.across(F.col(name), cross_slice_window).alias(f"_into_{name}")
                    for name, scan in scans.items()
                ),
            )
        )
        partial_results = sliced.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        # Safe to broadcast: each boundary yields at most two slices, so there are at most 2 * MAX_SLICES rows.
        return (
            join_lookup(partial_results, F.broadcast(slice_states), slice_key)
            .withColumns(
                {
                    name: s.combine(F.col(name), F.col(f"_into_{name}"))
                    for name, s in scans.items()
                }
            )
            .select(*df.columns, *scans)
        )

    def _choose_cuts(self, sort_keys_df: DataFrame) -> list:
        """Sample range boundaries about one slice apart within each group. Small groups get none."""
        rows_per_slice = int(
            sort_keys_df.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = sort_keys_df.sample(
            fraction=samples_per_slice / rows_per_slice, seed=1
        )
        if (
            len(sample.select().take(_MIN_SLICES * samples_per_slice))
            < _MIN_SLICES * samples_per_slice
        ):
            return []
        try:
            estimated_slices = sample.persist().count() / samples_per_slice
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*self.order)
            )
            return (
                sample.sample(fraction=min(1.0, MAX_SLICES / estimated_slices), seed=2)
                .select(
                    self._group_hash().alias("group_hash"),
                    F.to_json(
                        F.struct(*sort_keys_df.columns), JSON_TIMESTAMP_OPTIONS
                    ).alias("position"),
                    row_num.alias("place"),
                )
                .filter(F.col("place") % samples_per_slice == 0)
                .collect()
            )
        finally:
            sample.unpersist()

    def _group_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _slice_number(self) -> Column:
        """Count the slice boundaries at or before the row, using binary search."""
        bounds_json = F.lit(
            "[" + ",".join(bound.position for bound in self._cuts) + "]"
        )
        bounds = F.sort_array(
            F.from_json(
                bounds_json, ArrayType(self._position_type), JSON_TIMESTAMP_OPTIONS
            )
        )
        sort_key = F.struct(*self.keys, *self.order)
        steps = F.lit(
            [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
