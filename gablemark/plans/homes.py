"""Entity resolution: identify listings that refer to the same home."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.operators.components import connected_components
from gablemark.operators.joins import broadcast_or_salt, join_lookup
from gablemark.sources.tables import read_table
from gablemark.storage.scratch import materialize


def address_match_key() -> Column:
    """Build a match key from postal code and address, ignoring case and spaces; null if either is missing."""
    postal_code, address = (
        F.replace(F.lower(column), F.lit(" ")) for column in ("postal_code", "address")
    )
    is_known = (postal_code != "") & ~address.isin("", "unknown")
    return F.when(is_known, F.concat_ws(" ", postal_code, address))


def location_match_key() -> Column:
    """Build a match key from coordinates and size; null if any is missing. Portals use (0, 0) for no coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    size = F.col("size_m2")
    is_known = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & size.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    return F.when(is_known, F.concat_ws(" ", latitude, longitude, size))


def same_home_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same home across portals and relistings. `home_id` is the cluster's minimum id.

    Listings match on address, or on coordinates and size, and each connected component is one home.
    To avoid generating pairs and keep the graph small, listings with the same address are first collapsed into
    one node, and each node is then linked to the minimum node with the same location key.
    """
    listings = read_table(spark, data_dir, "listings")
    match_keys = listings.select(
        "id",
        "source",
        address_match_key().alias("address"),
        location_match_key().alias("spot"),
    )
    by_address = join_lookup(
        match_keys, _min_member_per_shared_key(match_keys, "address", "id"), ["address"]
    )
    nodes = materialize(
        by_address.select(
            "id", "source", "spot", F.coalesce("least", "id").alias("node")
        )
    )

    edges = join_lookup(
        nodes, _min_member_per_shared_key(nodes, "spot", "node"), ["spot"], "inner"
    ).select("node", "least")
    with_roots = broadcast_or_salt(
        nodes, connected_components(edges), ["node"], "id", "left"
    )
    clustered = with_roots.select(
        "id", "source", F.coalesce("root", "node").alias("home_id")
    )

    counts = F.count("*").alias("advert_count"), F.count_distinct("source").alias(
        "source_count"
    )
    # Most homes have a single listing. Excluding them keeps the lookup side of the join small.
    multi_listing_homes = (
        clustered.groupBy("home_id").agg(*counts).filter("advert_count > 1")
    )
    return (
        join_lookup(clustered, multi_listing_homes, ["home_id"])
        .fillna({"advert_count": 1, "source_count": 1})
        .drop("source")
    )


def _min_member_per_shared_key(
    df: DataFrame, key_column: str, member_column: str
) -> DataFrame:
    """Return the minimum member, as `least`, for each non-null key with multiple distinct members."""
    bounds = (
        df.dropna(subset=key_column)
        .groupBy(key_column)
        .agg(F.min(member_column).alias("least"), F.max(member_column).alias("most"))
    )
    return bounds.filter("least != most").drop("most")
