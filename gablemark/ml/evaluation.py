"""Model evaluation: a deterministic train/test split, and regression metrics as aggregate expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.listing import is_plausible

TEST_ID_PREFIXES = ("0", "1", "2")
METRICS = ("r2_score", "mae", "rmse", "mape")


def train_test_split(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the plausible listings into training and test sets by id prefix.

    Ids are random hex strings, so about 3/16 of the rows are held out. Unlike a random split, this assigns a listing to
    the same set in every run, so no earlier model has been trained on a later model's test data.
    """
    valid_listings = listings.filter(is_plausible())
    is_held_out = F.substring("id", 1, 1).isin(*TEST_ID_PREFIXES)
    return valid_listings.filter(~is_held_out), valid_listings.filter(is_held_out)


def error_measures(actual: Column, predicted: Column) -> list[Column]:
    """Return an aggregate expression for each of `METRICS`.

    All are null for empty input, and R-squared is also null when the actual values are constant. Decimal errors are
    squared and summed exactly, so equally accurate models get identical metrics.
    """
    error = predicted - actual
    mean_squared_error = F.sum(error * error).cast("double") / F.nullif(
        F.count(error), F.lit(0)
    )
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    return [
        (1 - mean_squared_error / variance).alias("r2_score"),
        F.avg(F.abs(error).cast("double")).alias("mae"),
        F.sqrt(mean_squared_error).alias("rmse"),
        (100 * F.avg(F.abs(error).cast("double") / actual)).alias("mape"),
    ]


def evaluate(listings: DataFrame, predicted: Column) -> dict[str, float | int | None]:
    """Compute the `METRICS` of `predicted` against `price`, along with the `test_rows` count."""
    metrics = error_measures(F.col("price"), predicted.cast("double"))
    return listings.agg(F.count("*").alias("test_rows"), *metrics).first().asDict()
