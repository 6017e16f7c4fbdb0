"""Geospatial k-nearest-neighbor search that avoids comparing every pair within the maximum radius."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemark.functions.geo import EARTH_RADIUS_KM, distance_km
from gablemark.storage.scratch import materialize

_INITIAL_RADIUS_M = 5
_RADIUS_GROWTH_FACTOR = 5
_AXES = ("_x", "_y", "_z")

# Target input rows and comparisons per task. Both matter because a task sorts its input and its output pairs.
_ROWS_PER_TASK = 500_000
_COMPARISONS_PER_TASK = 4_000_000
# Slices are hash-partitioned, which only balances the load if each task gets several.
_SLICES_PER_TASK = 8


def find_nearest_places(
    origins: DataFrame,
    places: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    count: int,
    max_metres: int,
) -> DataFrame:
    """Add `nearest`, an array of up to `count` (`metres`, `place`) structs sorted by distance, to each origin.

    `origins` must be distinct, and those without a match are dropped. Both inputs need `latitude` and `longitude`.
    A place must match its origin on `join_keys` and satisfy `condition`, which references the place's columns through
    the `place` struct. Distances are rounded to whole metres. Ties are broken by the place's columns, in order.

    The search radius starts at a few metres and grows only for origins that still have too few matches, so dense and
    sparse areas need about the same number of comparisons per origin. Reduce co-located places beforehand.

    Comparisons are counted up front, so a larger workload increases the number of tasks, not the memory per task.
    """
    radii = [max_metres]
    while radii[0] >= _INITIAL_RADIUS_M * _RADIUS_GROWTH_FACTOR:
        radii.insert(0, radii[0] // _RADIUS_GROWTH_FACTOR)
    origin_keys = origins.columns
    places = materialize(places)
    results = []
    for radius in radii:
        origins = materialize(origins)
        nearest = (
            _join_within_radius(origins, places, join_keys, condition, radius)
            .select(*origin_keys, F.struct("metres", "place").alias("pair"))
            .withColumn(
                "rank",
                F.row_number().over(Window.partitionBy(*origin_keys).orderBy("pair")),
            )
            .filter(F.col("rank") <= count)
            .groupBy(*origin_keys)
            .agg(F.sort_array(F.collect_list("pair")).alias("nearest"))
        )
        if radius < max_metres:
            nearest = materialize(nearest.filter(F.size("nearest") == count))
            origins = origins.join(nearest, origin_keys, "left_anti")
        results.append(nearest)
    return reduce(DataFrame.union, results)


def _join_within_radius(
    origins: DataFrame,
    places: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    radius: int,
) -> DataFrame:
    """Return the matching origin-place pairs within `radius` metres.

    A 3D grid avoids special cases at the antimeridian and the poles. Each origin probes eight cells.
    """
    padded_radius = radius + 1
    point = dict(zip(_AXES, _cartesian_coordinates()))
    grid_coords = [F.col(axis) / (2 * padded_radius) for axis in _AXES]

    def hash_cell(corner: Iterable[Column]) -> Column:
        """Hash the join keys and cell into one value for fast sorting. Collisions only add extra comparisons."""
        return F.xxhash64(
            *(F.col(name).try_cast(places.schema[name].dataType) for name in join_keys),
            *corner,
        )

    indexed = places.select(
        *join_keys,
        F.struct("*").alias("place"),
        *(col.alias(axis) for axis, col in point.items()),
    )
    indexed = indexed.withColumn("_cube", hash_cell(map(F.floor, grid_coords)))
    indexed = indexed.withColumnsRenamed({axis: f"_place{axis}" for axis in _AXES})
    corners = product(
        *((F.floor(coord - 0.5), F.floor(coord - 0.5) + 1) for coord in grid_coords)
    )
    cell_hashes = F.array_distinct(F.array(*map(hash_cell, corners)))
    probes = origins.withColumns(point).withColumn("_cube", F.explode(cell_hashes))

    # Prefilter on Euclidean distance, which rejects most places far more cheaply than great-circle distance.
    is_candidate = (
        sum((F.col(axis) - F.col(f"_place{axis}")) ** 2 for axis in _AXES)
        <= padded_radius**2
    )
    pair_coords = (
        F.col(name)
        for name in ("latitude", "longitude", "place.latitude", "place.longitude")
    )
    metres = F.floor(distance_km(*pair_coords) * 1000 + 0.5).cast("int")
    pairs = _join_on_grid_cell(probes, indexed, join_keys).withColumn("metres", metres)
    return pairs.filter(F.when(is_candidate & condition, F.col("metres") <= radius))


def _join_on_grid_cell(
    origins: DataFrame, places: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join on `_cube` and `join_keys`, salting skewed cells to bound the task size.

    Spark sizes tasks by input bytes, a poor predictor of join output, so this sizes them by the number of pairs.
    The origins in a skewed cell are salted into slices, and the cell's places are replicated to each slice.
    """
    combined = origins.select("_cube", F.lit(True).alias("is_origin")).union(
        places.select("_cube", F.lit(False))
    )
    origin_count = F.count_if("is_origin")
    place_count = F.count_if(~F.col("is_origin"))
    comparisons = origin_count.cast("double") * place_count
    required_slices = F.least(
        F.ceil(comparisons * _SLICES_PER_TASK / _COMPARISONS_PER_TASK), origin_count
    )
    row_count = origin_count + place_count * F.greatest(required_slices, F.lit(1))
    estimated_tasks = comparisons / _COMPARISONS_PER_TASK + row_count / _ROWS_PER_TASK
    cell_stats = combined.groupBy("_cube").agg(
        required_slices.alias("_slices"), estimated_tasks.alias("tasks")
    )
    # Keep one row per skewed cell. All other cells aggregate into a single row whose null key never joins.
    grouped_cells = cell_stats.groupBy(
        F.when(F.col("_slices") > 1, F.col("_cube")).alias("_cube")
    )
    skewed_cells = materialize(
        grouped_cells.agg(
            F.max("_slices").alias("_slices"), F.sum("tasks").alias("tasks")
        )
    )
    num_partitions = math.ceil(skewed_cells.agg(F.sum("tasks")).first()[0] or 0)
    num_partitions = max(
        num_partitions, origins.sparkSession.sparkContext.defaultParallelism
    )

    num_slices = F.coalesce("_slices", F.lit(1))
    keys = ["_cube", "_slice", *join_keys]

    def salt_and_shuffle(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_cells.drop("tasks"), "_cube", "left").withColumn(
            "_slice", salt
        )
        return salted.drop("_slices").repartition(num_partitions, *keys)

    replicas = salt_and_shuffle(places, F.explode(F.sequence(F.lit(0), num_slices - 1)))
    return salt_and_shuffle(
        origins, F.pmod(F.xxhash64(*origins.columns), num_slices)
    ).join(replicas.hint("merge"), keys)


def _cartesian_coordinates() -> list[Column]:
    """Return Earth-centred x, y and z in metres. Euclidean distance never exceeds great-circle distance."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return [component * (EARTH_RADIUS_KM * 1000) for component in unit_vector]
