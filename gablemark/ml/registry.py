"""Warehouse-backed registry of price model versions, their metrics and the current deployment."""

import json
from collections.abc import Iterable
from dataclasses import fields
from datetime import datetime

from gablemark.ml.evaluation import METRICS
from gablemark.ml.price_model import PriceModel
from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.paths import SharedPath
from gablemark.storage.table import Table, Warehouse

MODEL_NAME = "price_predictor"

# Version label for the rule-based baseline, which is deployed until a trained model outperforms it.
RULE_VERSION = "rule"

_METRICS_SCHEMA = (
    "model_name string, model_version string, model_role string, parameters string, train_rows bigint, "
    "test_rows bigint, r2_score double, mae double, rmse double, mape double, evaluated_at timestamp_ntz"
)


class ModelRegistry:
    """Manages the artifacts under `models/<name>`. Saved versions are immutable."""

    def __init__(self, warehouse: Warehouse, name: str = MODEL_NAME):
        self.name = name
        self._path = warehouse.path / "models" / name
        self.metrics = Table(self._path / "metrics")
        self._deployment = Table(self._path / "deployment")

    def has_version(self, version: str) -> bool:
        return self._description(version).exists()

    def save(self, model: PriceModel, version: str) -> None:
        """Save a new version. The metadata file is written last and acts as the commit marker."""
        self._locations(version).replace(model.locations)
        metadata = {
            field.name: getattr(model, field.name)
            for field in fields(model)
            if field.name != "locations"
        }
        self._description(version).create_text(json.dumps(metadata, indent=2))

    def load(self, version: str) -> PriceModel:
        metadata = json.loads(self._description(version).read_text())
        return PriceModel(locations=self._locations(version).read(), **metadata)

    def log_metrics(self, results: Iterable[dict], now: datetime, run_id: str) -> None:
        """Append `evaluate` results tagged with `model_version` and `model_role`. Idempotent per `run_id`."""
        rows = [
            (
                self.name,
                result["model_version"],
                result["model_role"],
                *self._training(result["model_version"]),
            )
            + (result["test_rows"], *map(result.get, METRICS), now)
            for result in results
        ]
        self.metrics.append(
            create_small_dataframe(self._path.spark, rows, _METRICS_SCHEMA), run_id
        )

    def deployed_version(self) -> str:
        return (
            self._deployment.read().first().model_version
            if self._deployment.exists()
            else RULE_VERSION
        )

    def deploy(self, version: str, now: datetime) -> None:
        """Atomically switch the deployment to a saved version or the rule-based baseline."""
        if version != RULE_VERSION and not self.has_version(version):
            raise KeyError(f"{self.name} has no version {version}")
        schema = "model_version string, deployed_at timestamp_ntz"
        self._deployment.replace(
            create_small_dataframe(self._path.spark, [(version, now)], schema)
        )

    def _training(self, version: str) -> tuple[str | None, int]:
        """Return a version's training parameters as JSON, and its training row count."""
        if not self.has_version(version):
            return None, 0
        metadata = json.loads(self._description(version).read_text())
        return json.dumps(metadata["parameters"]), metadata["training_rows"]

    def _description(self, version: str) -> SharedPath:
        return self._path / "versions" / version / "model.json"

    def _locations(self, version: str) -> Table:
        return Table(self._path / "versions" / version / "locations")
