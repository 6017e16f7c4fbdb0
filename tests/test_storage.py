"""Test output tables and scratch storage."""

import tempfile
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gablemark.operators.filters import prefilter_by_batch_keys
from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.scratch import materialize, new_shared_path
from gablemark.storage.table import SchemaMismatchError, Warehouse
from tests.support import stop_before_writing, values


@pytest.fixture
def table(spark, output):
    return Warehouse(spark, output).table("example", partition_by="day")


@pytest.fixture
def rows(spark):
    return lambda *data: create_small_dataframe(
        spark, data, "day int, key string, value int"
    )


def test_table_can_be_overwritten_with_rows_read_from_itself(table, rows):
    snapshot_df = table.replace(rows((1, "a", 1))).read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert values(table.read()) == [(1, "a", 2)]
    assert values(snapshot_df) == [(1, "a", 1)]


def test_interrupted_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "a", 1)))
    with stop_before_writing("example"):
        table.replace(rows((2, "b", 2)))
    assert values(table.read()) == [(1, "a", 1)]
    assert [Path(folder).name for folder in table.unused_folders()] == ["day=2"]


def test_table_opened_by_name_retains_partitioning_and_format(spark, output, rows):
    warehouse = Warehouse(spark, output)
    warehouse.table("example", "day", "json").replace(
        rows((1, "a", 1), (2, "b", 1))
    ).drop_partitions({"1"})
    table = warehouse.table("example").append(rows((3, "c", 1)))
    assert values(table.read(), "key") == ["b", "c"] and table.partitions() == [
        "2",
        "3",
    ]
    assert [Path(folder).name for folder in table.unused_folders()] == ["day=1"]


def test_append_is_idempotent_per_run_id(table, rows):
    for run_id, value in (("first", 1), ("second", 2), ("first", 3)):
        table.append(rows((1, "a", value)), run_id)
    assert values(table.read(), "value") == [1, 2]
    assert values(table.read_run("second"), "value") == [2]


def test_replace_partitions_clears_target_partitions_without_new_rows(table, rows):
    table.replace(rows((1, "a", 1), (2, "b", 1), (3, "c", 1)))
    table.replace_partitions({"2", "3"}, rows((3, "d", 2)))
    assert values(table.read()) == [(1, "a", 1), (3, "d", 2)]


def test_merge_moves_row_between_partitions_without_rewriting_unaffected_files(
    table, rows
):
    table.replace(rows((1, "a", 1), (1, "b", 1), (2, "c", 1), (3, "d", 1)))
    unaffected_files = set(table.read({"2", "3"}).inputFiles())
    table.merge(rows((3, "a", 2), (4, "e", 2)), ["key"])
    assert values(table.read()) == [
        (1, "b", 1),
        (2, "c", 1),
        (3, "a", 2),
        (3, "d", 1),
        (4, "e", 2),
    ]
    assert unaffected_files < set(table.read().inputFiles())


def test_schema_mismatch_is_rejected_before_writing(table, rows):
    table.replace(rows((1, "a", 1)))
    with pytest.raises(SchemaMismatchError, match="value:bigint"):
        table.append(
            rows((1, "b", 1)).withColumn("value", F.col("value").cast("bigint"))
        )
    assert table.version() == 1 and not table.unused_folders()


def test_empty_table_preserves_schema_and_missing_table_raises(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(rows()).read().dtypes == rows().dtypes


def test_json_tables_preserve_microseconds_and_empty_strings(spark, output):
    data = [(datetime(2024, 1, 1, 0, 0, 0, 123_456), "", None)]
    table = Warehouse(spark, output).table("example", file_format="json")
    assert (
        values(
            table.replace(
                create_small_dataframe(
                    spark, data, "at timestamp_ntz, a string, b string"
                )
            ).read()
        )
        == data
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows((1, "a", 1))).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    path = new_shared_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")
    assert [str(Path(path.uri).parent)] == checkpoint_dirs


def test_new_revision_supersedes_run_and_dropped_run_can_be_rewritten(table, rows):
    table.append(rows((1, "a", 1)), "monday#1").append(
        rows((1, "b", 2)), "monday night#1"
    )
    assert values(table.append(rows((2, "a", 3)), "monday#2").read(), "value") == [2, 3]
    assert values(table.drop_run(table.revision_of("monday")).read(), "value") == [2]
    assert values(table.append(rows((2, "a", 4)), "monday#2").read(), "value") == [2, 4]


def test_only_latest_batch_id_is_tracked_per_stream(table, rows):
    run_ids = ["one batch 0", "load", "other batch 0", "one batch 1"]
    for value, run_id in enumerate([*run_ids, run_ids[-1]]):
        table.append(rows((1, "a", value)), run_id)
    assert values(table.read(), "value") == [0, 1, 2, 3]
    assert list(filter(table.has_run, run_ids)) == run_ids[1:]


def test_compacted_files_are_not_recompacted_below_threshold(table, rows, monkeypatch):
    monkeypatch.setattr("gablemark.storage.table.MAX_APPENDS", 3)
    file_counts = [
        len(table.append(rows((1, "a", n))).compact().read().inputFiles())
        for n in range(9)
    ]
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 3]
    assert len(table.compact().read().inputFiles()) == 1 and values(
        table.read(), "value"
    ) == list(range(9))


def test_key_prefilter_skips_parquet_pages_in_sorted_table(spark, output):
    keys_df = spark.range(0, 400_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("key")
    )
    stored_df = (
        Warehouse(spark, output).table("keys", sort_by="key").append(keys_df).read()
    )
    filtered_df = prefilter_by_batch_keys(stored_df, keys_df.limit(2), "key")
    assert len(filtered_df.collect()) == 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
    assert (
        keys_df.limit(1000)
        .join(prefilter_by_batch_keys(stored_df, keys_df.limit(1000), "key"), "key")
        .count()
        == 1000
    )
