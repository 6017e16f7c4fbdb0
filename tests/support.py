"""Helpers to build small input tables and to compare results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

import gablemark
from gablemark.sources.schemas import TABLES
from gablemark.storage.paths import SharedPath
from gablemark.storage.table import Warehouse

SQL_FILES = {
    file.stem: file
    for file in sorted(Path(gablemark.__file__).parent.glob("*/sql/*.sql"))
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({p},{s})": pa.decimal128(p, s)
        for p, s in ((12, 2), (10, 8), (11, 8), (4, 2))
    },
}

# Default column values, which tests can override. '{n}' is replaced with the row number within the table.
_PROPERTY_DEFAULTS = {
    "address": "Kade {n}",
    "postal_code": "1000AA",
    "city": "Delft",
    "size_m2": 100,
}
_ADVERT_DEFAULTS = {
    "source": "portal",
    "source_id": "{n}",
    **_PROPERTY_DEFAULTS,
    "price": 400_000,
}
_FETCH_DEFAULTS = {
    "page_id": "{n}",
    "source": "portal",
    "url": "/{n}",
    "status": 200,
    "fetched_at": "2024-11-11 20:00",
}
_TABLE_DEFAULTS = {
    "listings": {"id": "l{n}", **_ADVERT_DEFAULTS, "scraped_at": "2024-09-30 12:00"},
    "scraped_records": {
        "record_id": "{n}",
        **_ADVERT_DEFAULTS,
        "scraped_at": "2024-11-01",
        "landed_at": "2024-11-01 01:00",
    },
    "search_pages": {
        **_FETCH_DEFAULTS,
        "crawl_id": "{n}",
        "city": "delft",
        "page_no": 1,
    },
    "detail_pages": {**_FETCH_DEFAULTS, "source_id": "{n}"},
    "stat_responses": {
        "response_id": "{n}",
        "base_url": "https://stats.example",
        "dataset_key": "house_prices",
        "dataset_id": "D1",
        "endpoint": "TypedDataSet",
        "status": 200,
        "collected_at": "2024-10-01 01:00",
    },
    "probe_reports": {"report_id": "{n}", "explored_at": "2024-10-01"},
    "price_updates": {
        "event_id": "{n}",
        "property_id": "l1",
        "event_time": "2024-01-01",
        "received_at": "2024-09-01",
    },
    "valuation_requests": {
        "request_id": "{n}",
        **_PROPERTY_DEFAULTS,
        "requested_at": "2024-05-01",
    },
    "predictions": {
        "id": "p{n}",
        "model_name": "model",
        "model_version": "v1",
        "predicted_price": 400_000,
    },
    "sale_deeds": {
        "deed_id": "{n}",
        "sale_price": 400_000,
        "sale_date": "2024-06-01",
        "registered_at": "2024-07-01",
    },
    "task_runs": {
        "task_id": "{n}",
        "run_id": 1,
        "track": "data",
        "command": "load",
        "description": "Load",
        "finished_at": "2024-10-01",
    },
    "postal_areas": {
        "area_code": "1000",
        "neighborhood": "Centrum",
        "city": "Delft",
        "region_code": "GM01",
    },
    "saved_searches": {"search_id": "{n}", "user_id": "{n}"},
}


class Tables:
    """An input directory containing every table. Each `add` appends a file, by default with the latest mtime."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        self._row_numbers = {name: count(1) for name in TABLES}
        self._file_numbers = count(1)
        for name in TABLES:
            (data_dir / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *rows: dict, days_old: int = 0) -> "Tables":
        """Append rows, filling omitted columns with defaults or nulls. Numbers and timestamps may be strings."""
        filled_rows = []
        for row, row_number in zip(rows, self._row_numbers[name]):
            assert row.keys() <= TABLES[name].keys()
            defaults = {
                column: str(value).format(n=row_number)
                for column, value in _TABLE_DEFAULTS[name].items()
            }
            filled_rows.append(defaults | row)
        columns = {
            column: pa.array(
                [_cast_value(row.get(column), data_type) for row in filled_rows],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in TABLES[name].items()
        }
        return self.add_arrow(name, pa.table(columns), days_old)

    def add_arrow(
        self, name: str, arrow_table: pa.Table, days_old: int = 0
    ) -> "Tables":
        file_number = next(self._file_numbers)
        file = Path(self.dir, f"{name}.parquet", f"{file_number:04d}.parquet")
        pq.write_table(arrow_table, file)
        mtime = file.stat().st_mtime + file_number - days_old * 86_400
        os.utime(file, (mtime, mtime))
        return self


def _cast_value(value, data_type: str):
    if value is None or data_type in ("string", "boolean"):
        return value
    if data_type == "timestamp_ntz":
        return datetime.fromisoformat(str(value))
    return {"int": int, "bigint": int, "double": float}.get(
        data_type, lambda number: Decimal(str(number))
    )(value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def python_batches_within(max_bytes: int) -> Iterator[None]:
    """Fail the enclosed job if a `mapInArrow` function yields a batch larger than `max_bytes`."""
    original_map_in_arrow = ClassicDataFrame.mapInArrow

    def map_with_size_check(df: DataFrame, func: Callable, schema) -> DataFrame:
        def check_batch_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in func(batches):
                if batch.nbytes > max_bytes:
                    raise MemoryError(f"A batch of {batch.nbytes} bytes")
                yield batch

        return original_map_in_arrow(df, check_batch_sizes, schema)

    with patch.object(ClassicDataFrame, "mapInArrow", map_with_size_check):
        yield


@contextmanager
def stop_before_writing(table_name: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a Spark application crash just before a table commit and assert that the enclosed job fails."""
    original_create_text = SharedPath.create_text
    write_counter = count()

    def create_text_or_fail(path: SharedPath, text: str) -> None:
        if (
            f"/{table_name}/versions/" in path.uri
            and next(write_counter) == after_writes
        ):
            raise OSError("stopped by the test")
        original_create_text(path, text)

    with patch.object(SharedPath, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def precompute_results(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `func` to a thread pool for the `name` parameter of each selected test that uses the calling fixture.

    On tiny tables, single-threaded query planning dominates job runtime, so this makes the suite several times faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(func, name)
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


def read_stored_table(
    spark: SparkSession, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    return Warehouse(spark, output_dir).table(name, file_format=file_format).read()


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as sorted scalars if exactly one column is specified."""
    rows = sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_reference_sql(name: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a job's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = [path] if path.is_file() else sorted(path.glob("*.parquet"))
            if files:
                connection.sql(
                    f"CREATE VIEW {table} AS FROM read_parquet({list(map(str, files))})"
                )
        result = connection.sql(SQL_FILES[name].read_text(encoding="utf-8"))
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str | Path) -> None:
    columns, expected = run_reference_sql(name, data_dir)
    assert expected, "The input gives this job nothing to return"
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_matches_dicts(result_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that `result_df` matches the expected rows, comparing only the columns in `result_df`."""
    expected_rows = [
        tuple(row[column] for column in result_df.columns) for row in expected
    ]
    assert expected_rows, "The input gives this job nothing to return"
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and tolerating floating-point error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"There are {len(actual)} rows, not {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
