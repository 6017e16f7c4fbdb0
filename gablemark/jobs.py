"""Job discovery for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from gablemark import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all modules in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose positional parameters are (spark, data_dir)."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getfullargspec(func).args == ["spark", "data_dir"]
    }
