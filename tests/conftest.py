import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gablemark.operators.ordered_groups import SLICE_ROWS_SETTING
from gablemark.session import build_session
from tests.odd_rows import add_edge_case_rows
from tests.support import Tables, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Create a folder of empty input tables for a test to populate."""
    return Tables(tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the slice size so that small inputs exercise the skew handling for hot keys."""
    with setting(spark, SLICE_ROWS_SETTING, "4"):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return add_edge_case_rows(Tables(tmp_path_factory.mktemp("odd"))).dir


@pytest.fixture(params=["sample tables", "odd rows"])
def data_dir(request, sample_data, odd_data) -> str:
    """Runs a test on the smallest sample tables, and again on the odd rows."""
    return odd_data if request.param == "odd rows" else str(sample_data / "sf0.001")
