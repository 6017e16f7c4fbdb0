"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gablemark.storage.paths import SharedPath

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def new_shared_path(spark: SparkSession, label: str) -> SharedPath:
    """An unused path under ``spark.checkpoint.dir``. Only a local session can do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gablemark-")
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir) / f"gablemark-{label}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to shared scratch space and read it back. Files are deleted on exit or when their owner is closed.

    This truncates the lineage and computes `df` once for all consumers. It also gives the planner accurate
    size statistics, so a join broadcasts the result exactly when it is small enough.
    """
    spark = df.sparkSession
    scratch_dir = new_shared_path(spark, "scratch")
    cleanup = scratch_dir.create_temporary_folder()
    if owner := _cleanup_stack.get():
        owner.callback(cleanup)
    data_uri = (scratch_dir / "rows").uri
    df.write.parquet(data_uri, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(data_uri)


@contextmanager
def scratch_owned_by(owner: ExitStack) -> Iterator[None]:
    """Delete data that this thread materializes in the block when `owner` is closed. Use to free space in loops."""
    token = _cleanup_stack.set(owner)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)
