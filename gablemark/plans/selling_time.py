"""Survival analysis of how long homes take to sell.

Mean days on market of sold homes is biased low in a slow market because it excludes unsold homes. The
Kaplan-Meier (1958) estimator treats an unsold or withdrawn advert as right-censored at its last observation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemark.functions.dates import truncate_to_day
from gablemark.functions.listing import is_rental
from gablemark.ml.home_traits import normalized_city
from gablemark.sources.tables import read_table

HORIZON_DAYS = (30, 90, 180)

# Allow for floating-point error: a product that should be exactly 0.5 can evaluate slightly higher.
_MEDIAN_SURVIVAL_THRESHOLD = 0.5 + 1e-12


def compute_survival_curves(listings: DataFrame) -> DataFrame:
    """Compute `ended` and `sold` counts and the survival probability (`unsold`) per `place` and `days` since listing.

    A null `place` is the national total, and `city` is a representative spelling of the place. Excludes rentals and
    adverts with no listing date or a negative duration. Listings are aggregated to one row per place and duration
    before any window is applied, so large cities do not cause partition skew.
    """
    days = F.datediff(
        F.coalesce(truncate_to_day("sold_date"), truncate_to_day("scraped_at")),
        truncate_to_day("listed_date"),
    )
    event_counts = (
        listings.filter(~is_rental() & (days >= 0))
        .groupBy(
            normalized_city().alias("place"),
            days.alias("days"),
            F.trim(F.lower("city")).alias("city"),
        )
        .agg(F.count("*").alias("ended"), F.count("sold_date").alias("sold"))
        .withColumn("place", F.explode(F.array("place", F.lit(None))))
        .groupBy("place", "days")
        .agg(
            F.min("city").alias("city"),
            F.sum("ended").alias("ended"),
            F.sum("sold").alias("sold"),
        )
    )
    place_window = Window.partitionBy("place")
    curves = event_counts.withColumn(
        "waiting", F.sum("ended").over(place_window.orderBy(F.desc("days")))
    )
    return curves.withColumn(
        "unsold",
        F.product(1 - F.col("sold") / F.col("waiting")).over(
            place_window.orderBy("days")
        ),
    )


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median days to sale and the probability of selling within 30, 90 and 180 days, including unsold homes.

    Returns one row per normalized city and a national row with a null city. The median is null until survival drops
    to 50%. A probability is null if survival is above zero and no listing was observed for the full horizon. For
    comparison, `avg_days_of_sold` is the simple mean over sold homes.
    """
    days, survival = F.col("days"), F.col("unsold")

    def sold_within_pct(horizon: int) -> Column:
        is_estimable = (F.max(days) >= horizon) | (F.min(survival) == 0)
        sale_probability = 1 - F.min(F.when(days <= horizon, survival).otherwise(1.0))
        return F.when(is_estimable, 100 * sale_probability).alias(
            f"sold_within_{horizon}d_pct"
        )

    metrics = (
        compute_survival_curves(read_table(spark, data_dir, "listings"))
        .groupBy("place")
        .agg(
            F.when(F.col("place").isNotNull(), F.min("city")).alias("city"),
            F.sum("ended").alias("listing_count"),
            F.sum("sold").alias("sold_count"),
            F.min(F.when(survival <= _MEDIAN_SURVIVAL_THRESHOLD, days)).alias(
                "median_days"
            ),
            *map(sold_within_pct, HORIZON_DAYS),
            F.try_divide(F.sum(days * F.col("sold")), F.sum("sold")).alias(
                "avg_days_of_sold"
            ),
        )
    )
    return metrics.drop("place")
