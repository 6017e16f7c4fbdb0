"""Train, deploy, score and explain the price model, and evaluate predictions logged by earlier models."""

import json
import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.clock import REPORT_TIME, run_id
from gablemark.functions import listing
from gablemark.functions.dates import timestamp_literal
from gablemark.functions.pricing_rule import price_band, rule_based_price
from gablemark.functions.validation import missing_column_reason
from gablemark.ml.evaluation import error_measures, evaluate, train_test_split
from gablemark.ml.home_traits import (
    ALL_FEATURES,
    POSTAL_AREA,
    STORED_FEATURE_TERMS,
    FEATURE_TERMS,
)
from gablemark.ml.price_model import PriceModel, fit_price_model
from gablemark.ml.registry import RULE_VERSION, ModelRegistry
from gablemark.operators.joins import salted_join
from gablemark.operators.least_squares import fit_least_squares
from gablemark.plans import features
from gablemark.plans.valuation import REQUIRED_FIELDS
from gablemark.sources.schemas import LISTINGS, MONEY_TYPE, ddl
from gablemark.sources.tables import read_table, create_small_dataframe
from gablemark.storage.listing_table import filter_scraped_since
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

log = logging.getLogger(__name__)

TRAINING_DAYS = 30
AMOUNTS = ("predicted_price", "confidence_lower", "confidence_upper")
SCORED_COLUMNS = (
    "property_id",
    "model_name",
    "model_version",
    *AMOUNTS,
    "prediction_interval",
    "prediction_date",
)

# Only features that all adverts report consistently are used to explain prices.
EXPLAINED_FEATURES = [
    feature for feature in ALL_FEATURES if feature not in ("plot_size_m2", POSTAL_AREA)
]


def build_version_name(now: datetime, days: int | None = None) -> str:
    """Build a version name from the run ID and, if given, the training window in days."""
    return run_id(now) + (f"-{days}d" if days else "")


def load_or_train_model(
    registry: ModelRegistry, train_df: DataFrame, version: str, *fit_args
) -> PriceModel | None:
    """Load a model version from the registry, training and saving it first if it does not exist yet."""
    if not registry.has_version(version):
        model = fit_price_model(train_df, *fit_args)
        if model is None:
            log.warning("There are no listings to train version %s on", version)
            return None
        registry.save(model, version)
    return registry.load(version)


def with_model_inputs(
    model: PriceModel, properties: DataFrame, data_dir: str, now: datetime
) -> DataFrame:
    """Add feature store columns to the properties if the model was trained on them."""
    store_features = set(model.importance) - set(ALL_FEATURES)
    return (
        features.with_stored_features(properties, data_dir, now)
        if store_features
        else properties
    )


def evaluate_model(model: PriceModel, test_df: DataFrame) -> dict:
    return evaluate(model.predict(test_df), F.col("predicted_price"))


def price_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    days: int = TRAINING_DAYS,
) -> DataFrame:
    """Train the price model on recently scraped listings, and register it with its parameters and metrics.

    Returns a prediction for each listing in the test set.
    """
    registry = ModelRegistry(Warehouse(spark, output_dir))
    version = build_version_name(now, days)
    recent = filter_scraped_since(
        read_table(spark, data_dir, "listings"), now - timedelta(days=days)
    )
    train_df, test_df = train_test_split(recent)
    model = load_or_train_model(registry, train_df, version)
    if model is None:
        return create_small_dataframe(
            spark, [], f"id string, price {MONEY_TYPE}, predicted_price double"
        )
    metrics = evaluate_model(model, test_df) | {
        "model_version": version,
        "model_role": "candidate",
    }
    registry.log_metrics([metrics], now, f"train-{version}")
    return model.predict(test_df).select("id", "price", "predicted_price")


def run_champion_challenger(
    listings: DataFrame, registry: ModelRegistry, version: str, now: datetime
) -> DataFrame:
    """Train a candidate, and deploy it if its RMSE is lower than the deployed version's on the same test set.

    Deployment is the last step, so an earlier failure leaves the incumbent in place. A retry reuses the
    metrics logged by the first attempt.
    """
    run = f"challenge-{version}"
    if not registry.metrics.has_run(run):
        registry.log_metrics(
            _compare_with_deployed(listings, registry, version), now, run
        )
    metrics = registry.metrics.read_run(run)
    candidate, incumbent = metrics.orderBy("model_role").take(2)

    candidate_is_better = candidate.rmse is not None and candidate.rmse < incumbent.rmse
    if candidate_is_better and registry.deployed_version() == incumbent.model_version:
        registry.deploy(version, now)
    return metrics.select(
        "model_role",
        F.lit(candidate.train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        "mae",
        "rmse",
        (
            F.col("model_role") == ("candidate" if candidate_is_better else "incumbent")
        ).alias("deployed"),
    )


def _compare_with_deployed(
    listings: DataFrame, registry: ModelRegistry, version: str
) -> list[dict]:
    train_df, test_df = train_test_split(listings)
    deployed_version = registry.deployed_version()
    if deployed_version == RULE_VERSION:
        incumbent_metrics = evaluate(test_df, rule_based_price())
    else:
        incumbent_metrics = evaluate_model(registry.load(deployed_version), test_df)
    model = load_or_train_model(registry, train_df, version)
    candidate_metrics = (
        evaluate_model(model, test_df)
        if model
        else {"test_rows": incumbent_metrics["test_rows"]}
    )
    return [
        incumbent_metrics
        | {"model_version": deployed_version, "model_role": "incumbent"},
        candidate_metrics | {"model_version": version, "model_role": "candidate"},
    ]


def price_model_retrain_and_deploy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Retrain the price model on all listings, and deploy it only if its test RMSE beats the incumbent's.

    Until a model has been deployed in `output_dir`, the incumbent is the rule-based baseline.
    """
    registry = ModelRegistry(Warehouse(spark, output_dir))
    return run_champion_challenger(
        read_table(spark, data_dir, "listings"), registry, build_version_name(now), now
    )


def price_model_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    version: str | None = None,
) -> DataFrame:
    """Estimate the price of every listing with a plausible size, and append that to `ml/predictions`, once.

    It scores with a saved `version`; by default with the one of this run, which it trains if need be. Stored
    predictions also carry the model's ten most important features and its held-out metrics.
    """
    warehouse = Warehouse(spark, output_dir)
    registry = ModelRegistry(warehouse)
    listings = read_table(spark, data_dir, "listings")
    train_df, _ = train_test_split(listings)
    model = (
        registry.load(version)
        if version
        else load_or_train_model(registry, train_df, build_version_name(now))
    )
    if model is None:
        return create_small_dataframe(spark, [], ddl("predictions", SCORED_COLUMNS))

    def to_map_column(values: dict) -> Column:
        return F.from_json(F.lit(json.dumps(values)), "map<string, double>")

    version = version or build_version_name(now)
    model_inputs = with_model_inputs(model, listings, data_dir, now)
    _, test_df = train_test_split(model_inputs)
    columns = {
        "property_id": F.col("id"),
        "model_name": F.lit(registry.name),
        "model_version": F.lit(version),
        **{amount: F.col(amount).cast(MONEY_TYPE) for amount in AMOUNTS},
        "prediction_interval": F.lit(model.parameters["interval_coverage"]).cast(
            "decimal(4,2)"
        ),
        "prediction_date": timestamp_literal(now),
        "feature_importance": to_map_column(model.top_features()),
        "model_metrics": to_map_column(evaluate_model(model, test_df)),
    }
    scored = (
        model.predict(model_inputs.filter(listing.has_plausible_size()))
        .withColumns(columns)
        .select(*columns)
    )
    run = f"{version}-at-{run_id(now)}"
    return (
        warehouse.table("ml/predictions")
        .append(scored, run)
        .read_run(run)
        .select(*SCORED_COLUMNS)
    )


def feature_store_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    days: int = TRAINING_DAYS,
    feature_version: str = features.FEATURE_VERSION,
) -> DataFrame:
    """Add labelled features to the feature store, then train and register the price model on stored features only.

    Uses each listing's latest row within the last `days` days. Returns a prediction for each listing in the test set.
    """
    warehouse = Warehouse(spark, output_dir)
    store = warehouse.table(features.LABELLED_STORE)
    run = f"{feature_version}-{run_id(now)}"
    if not store.has_run(run):
        tables = (
            read_table(spark, data_dir, name)
            for name in ("listings", "postal_areas", "stat_responses")
        )
        store.append(
            features.build_labelled_features(*tables, now, feature_version), run
        )

    recent = features.read_recent_features(
        warehouse, now, days, features.LABELLED_STORE
    )
    latest = F.max_by(F.struct("*"), F.struct("created_at", "feature_version")).alias(
        "latest"
    )
    features_df = materialize(
        recent.groupBy(F.col("property_id").alias("id"))
        .agg(latest)
        .select("id", "latest.*")
    )
    train_df, test_df = train_test_split(features_df)
    registry = ModelRegistry(warehouse)
    version = f"{build_version_name(now, days)}-features-{feature_version}"
    model = load_or_train_model(
        registry,
        train_df,
        version,
        [*STORED_FEATURE_TERMS, POSTAL_AREA],
        STORED_FEATURE_TERMS,
    )
    output_columns = [
        "property_id",
        *features.LOCATION_FEATURES,
        "local_inventory_level",
        "price",
    ]
    if model is None:
        return test_df.select(
            *output_columns, F.lit(None).cast("double").alias("predicted_price")
        ).limit(0)
    metrics = evaluate_model(model, test_df) | {
        "model_version": version,
        "model_role": "candidate",
    }
    registry.log_metrics([metrics], now, f"train-{version}")
    return model.predict(test_df).select(*output_columns, "predicted_price")


def valuation_by_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = REPORT_TIME,
    version: str | None = None,
) -> DataFrame:
    """Score each valuation request with a saved model `version`, defaulting to the deployed one.

    If the default is still the rule-based baseline, a challenger model is trained first. Requests have fewer features
    than listings, so the prediction interval is widened using test listings with those features set to null. A request
    that is incomplete or has an implausible size gets a `reason` instead of a price.
    """
    registry = ModelRegistry(Warehouse(spark, output_dir))
    listings = read_table(spark, data_dir, "listings")
    if not version and registry.deployed_version() == RULE_VERSION:
        run_champion_challenger(listings, registry, build_version_name(now), now)
    version = version or registry.deployed_version()

    requests = read_table(spark, data_dir, "valuation_requests")
    feature_names = [*FEATURE_TERMS, "latitude", "longitude"]
    null_features = {
        name: F.lit(None).cast(LISTINGS[name])
        for name in feature_names
        if name not in requests.columns
    }
    reason = F.coalesce(
        missing_column_reason(REQUIRED_FIELDS),
        F.when(~listing.has_plausible_size(), "implausible_size"),
    )
    inputs = requests.withColumns(
        {
            **null_features,
            "reason": reason,
            "size_m2": F.when(reason.isNull(), F.col("size_m2")),
        }
    )
    inputs = inputs.select(
        "request_id", "city", "postal_code", *feature_names, "reason"
    ).distinct()
    if version == RULE_VERSION:
        scored = inputs.withColumns(
            dict(zip(AMOUNTS, (rule_based_price(), *price_band(rule_based_price()))))
        )
    else:
        model = registry.load(version)
        unlabelled = inputs.withColumn("price", F.lit(None).cast(MONEY_TYPE))
        _, test_df = train_test_split(
            with_model_inputs(model, listings.withColumns(null_features), data_dir, now)
        )
        scored = model.widened_for(test_df).predict(
            with_model_inputs(model, unlabelled, data_dir, now), "request_id"
        )
    amounts = (F.col(amount).cast(MONEY_TYPE) for amount in AMOUNTS)
    return scored.select(
        "request_id", *amounts, F.lit(version).alias("model_version"), "reason"
    )


def price_model_linear_fit(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Regress price on size, rooms, age, garden and parking, and return the least-squares coefficients in euros."""
    has_plausible_year = F.col("build_year").isNull() | F.col("build_year").between(
        1500, 2030
    )
    listings = read_table(spark, data_dir, "listings")
    train_df = listings.filter(
        listing.is_plausible() & F.col("rooms").between(1, 50) & has_plausible_year
    )
    terms = {
        "intercept": F.lit(1),
        "size_m2": F.col("size_m2"),
        "rooms": F.col("rooms"),
        "property_age": listing.property_age(now.year, listing.DEFAULT_BUILD_YEAR),
        "has_garden": F.col("has_garden").eqNullSafe(True),
        "has_parking": F.col("has_parking").eqNullSafe(True),
    }
    fit = fit_least_squares(train_df, terms, F.col("price"))
    rows = [(term, fit.coefficients.get(term), fit.rows) for term in terms]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, training_rows bigint"
    )


def price_model_feature_importance(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Fit a model on all plausible listings, and rank the top features by their effect on its predictions."""
    train_df = read_table(spark, data_dir, "listings").filter(listing.is_plausible())
    model = fit_price_model(train_df, EXPLAINED_FEATURES)
    ranked = enumerate(model.top_features(limit).items(), 1) if model else []
    rows = [
        (rank, feature, importance, model.training_rows)
        for rank, (feature, importance) in ranked
    ]
    return create_small_dataframe(
        spark,
        rows,
        "rank_no int, feature string, importance double, training_rows bigint",
    )


def evaluate_model_versions(predictions: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each logged version's first prediction time and its error metrics on listings with a plausible price."""
    prices = listings.filter(listing.has_plausible_price()).select(
        F.col("id").alias("property_id"), "price"
    )
    price = F.col("price")
    lower = F.col("confidence_lower")
    upper = F.col("confidence_upper")
    is_covered = F.when(
        lower.isNotNull() & upper.isNotNull(), price.between(lower, upper)
    )
    return (
        salted_join(predictions, prices, ["property_id"], "id", "left")
        .groupBy("model_name", "model_version")
        .agg(
            F.min("prediction_date").alias("started_at"),
            F.count("price").alias("prediction_count"),
            *error_measures(price, F.col("predicted_price")),
            F.avg(is_covered.cast("int")).alias("interval_coverage"),
        )
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every logged model version against asking prices: R², MAE, RMSE, MAPE and interval coverage."""
    metrics = evaluate_model_versions(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "listings"),
    )
    return metrics.filter(F.col("prediction_count") > 0).drop("started_at")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged models with their latest version, their best version by RMSE, and the R² of the best.

    The latest version is chosen by first prediction time, because names do not sort as strings: v1.10 follows v1.9.
    """
    metrics = evaluate_model_versions(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "listings"),
    )
    latest = F.max(
        F.when(F.col("started_at").isNotNull(), F.struct("started_at", "model_version"))
    )
    best = F.min(
        F.when(F.col("rmse").isNotNull(), F.struct("rmse", "model_version", "r2_score"))
    )
    return metrics.groupBy("model_name").agg(
        F.lit("regression").alias("model_type"),
        F.count("*").alias("version_count"),
        latest["model_version"].alias("latest_version"),
        latest["started_at"].alias("latest_since"),
        best["model_version"].alias("best_version"),
        best["r2_score"].alias("accuracy"),
    )
