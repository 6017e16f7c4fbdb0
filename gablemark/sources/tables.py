"""Input table readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablemark.sources.schemas import ddl
from gablemark.storage.paths import SharedPath
from gablemark.storage.table import Table

# By default, a file stream ignores files over a week older than the newest, which can skip moved or restored files.
_UNLIMITED_FILE_AGE = "365000d"


def table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    A warehouse table with the same name in `data_dir` takes precedence, so a load job's output directory
    can be used as a report's input directory.
    """
    warehouse_table = Table(SharedPath(spark, str(data_dir)) / name)
    if warehouse_table.exists():
        return warehouse_table.read()
    return spark.read.schema(ddl(name)).parquet(table_path(spark, data_dir, name).uri)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. By default, a micro-batch reads all new files."""
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(ddl(name)).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not path.is_file():
        return reader.parquet(path.uri)
    # A file stream requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent_dir, _, file_name = path.uri.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{file_name}}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame, e.g. a run summary. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if `df` has fewer partitions than cores. Large scans are not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
