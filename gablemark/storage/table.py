"""Versioned, file-based output tables with atomic commits.

Spark cannot overwrite files that it is reading, and an interrupted overwrite leaves a partial table. Every write
therefore goes to a new folder and is committed by creating a small version file that lists the active folders::

    <table>/data/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/versions/00000001.json

Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gablemark.functions.json_values import JSON_TIMESTAMP_OPTIONS
from gablemark.operators.filters import prefilter_by_batch_keys
from gablemark.storage.paths import SharedPath
from gablemark.storage.scratch import materialize, new_shared_path

log = logging.getLogger(__name__)

# Partition key in each write's folder name. Reserved: tables must not have a column with this name.
WRITE_COLUMN = "write_id"

# A run id of the form "<name>#<revision>" supersedes other revisions with the same name.
REVISION_SEPARATOR = "#"

# Only the latest "<stream> batch <number>" run id is retained, since a stream only replays its latest batch.
BATCH_SEPARATOR = " batch "

# Tiered compaction: `compact` merges this many folders of one tier into a single folder of the next. A write id
# contains one marker for each time its rows have been compacted.
MAX_APPENDS = 32
_MERGED_MARKER = "m"

_FORMAT_OPTIONS = {"parquet": {}, "json": JSON_TIMESTAMP_OPTIONS}


class SchemaMismatchError(ValueError):
    """Raised when incoming data does not match the target table's schema."""


@dataclass(frozen=True)
class _TableVersion:
    partition_by: str | None
    file_format: str
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    writes_by_run: dict[str, str] = field(default_factory=dict)
    made_by: str | None = None


class Table:
    """A versioned table of Parquet or JSON files, optionally partitioned by one column.

    `partition_by` and `file_format` apply when the table is created; `partition_by` also applies on a full overwrite.
    The partition column must be non-null and low-cardinality, such as a day or week. Partitions are identified by
    their value as a string. Each file is sorted by `sort_by` to enable data skipping for selective key lookups.

    Writes with a `run_id` are idempotent. Write methods return the table for chaining, as in
    ``table.replace(df).read()``.
    """

    def __init__(
        self,
        path: SharedPath,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sort_by: str | None = None,
    ):
        self.path = path
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._known = _TableVersion(partition_by, file_format)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has_run(self, run_id: str | None) -> bool:
        return run_id in self._current().writes_by_run

    def last_run(self) -> str | None:
        return next(reversed(self._current().writes_by_run), None)

    def last_changed_by(self) -> str | None:
        """Return the run id of the latest commit, or None if it had none."""
        return self._current().made_by

    def revision_of(self, name: str) -> str | None:
        """Return the full run id of the stored revision of `name`, if any."""
        return next(
            (
                run
                for run in self._current().writes_by_run
                if run.startswith(name + REVISION_SEPARATOR)
            ),
            None,
        )

    def partitions_changed_since(self, version: int) -> set[str]:
        """Return the partitions written or dropped since `version`."""
        return set(
            map(
                _parse_partition_value,
                set(self._load(version).folders) ^ set(self._current().folders),
            )
        )

    def partitions(self) -> list[str]:
        return sorted(
            {_parse_partition_value(folder) for folder in self._current().folders}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        partition_column = self._current().partition_by
        values_df = (
            df.select(partition_column)
            .distinct()
            .select(F.col(partition_column).cast("string"))
        )
        return {value for (value,) in values_df.collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later writes do not affect the result."""
        current = self._current()
        folders = [
            f
            for f in current.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._read(current, folders)

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows in the current version that were written by `run_id`."""
        current = self._current()
        write_dir = current.writes_by_run[run_id]
        return self._read(
            current,
            [folder for folder in current.folders if folder.startswith(write_dir)],
        )

    def replace(self, df: DataFrame, run_id: str | None = None) -> "Table":
        """Overwrite the entire table with `df`."""
        return self._write(
            df, run_id, keep=lambda folder: False, partition_by=self._partition_by
        )

    def append(self, df: DataFrame, run_id: str | None = None) -> "Table":
        return self.replace_partitions((), df, run_id)

    def append_unseen(
        self, df: DataFrame, key_columns: Sequence[str], run_id: str | None = None
    ) -> "Table":
        """Append the rows whose key is not already in the table. Keys in `df` must be unique and non-null.

        A key must always map to the same partition, since only the partitions present in `df` are scanned. The scan
        applies `prefilter_by_batch_keys` to the last key column, which skips historical data if it is a sequential id.
        """
        current = self._current()
        if run_id in current.writes_by_run:
            return self
        if current.folders:
            self.compact()
            df = materialize(df)
            existing_df = self.read(
                self.partitions_of(df) if current.partition_by else None
            )
            existing_df = prefilter_by_batch_keys(existing_df, df, key_columns[-1])
            # Semi join first so a small batch can be broadcast; a direct anti join would shuffle all stored keys.
            matched_df = existing_df.join(df, list(key_columns), "left_semi")
            df = df.join(matched_df, list(key_columns), "left_anti").select(*df.columns)
        return self.append(df, run_id)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, run_id: str | None = None
    ) -> "Table":
        """Atomically drop `partitions` and append `df`, leaving all other files unchanged."""
        self.check_schema(df)
        return self._write(
            df,
            run_id,
            keep=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def drop_run(self, run_id: str) -> "Table":
        """Roll back a run by removing the rows it appended and its run id."""
        current = self._current()
        self._commit(_without_runs(current, {run_id}))
        return self

    def drop_partitions(self, partitions: Collection[str]) -> "Table":
        current = self._current()
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) not in partitions
        ]
        if retained_folders != current.folders:
            self._commit(current, folders=retained_folders)
        return self

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        run_id: str | None = None,
    ) -> "Table":
        """Rewrite the partitions containing any key in `keys_df` using `transform`, which may also add rows.

        Other partitions are scanned for their key columns only and are not rewritten.
        """
        if self.has_run(run_id):
            return self
        candidates_df = prefilter_by_batch_keys(
            self.read(), keys_df, keys_df.columns[-1]
        )
        affected_partitions = self.partitions_of(
            candidates_df.join(keys_df, keys_df.columns, "left_semi")
        )
        return self.replace_partitions(
            affected_partitions, transform(self.read(affected_partitions)), run_id
        )

    def merge(
        self, df: DataFrame, key_columns: Sequence[str], run_id: str | None = None
    ) -> "Table":
        """Upsert `df`, replacing existing rows that have the same non-null key."""
        if not self.exists():
            return self.replace(df, run_id)
        self.check_schema(df)
        keys_df = df.select(*key_columns)
        return self.update(
            keys_df,
            lambda existing_df: df.unionByName(
                existing_df.join(keys_df, list(key_columns), "left_anti")
            ),
            run_id,
        )

    def compact(self) -> "Table":
        """Compact appended folders by tier. Each row is rewritten O(log n) times over the table's lifetime.

        A compacted run can no longer be read individually, and its run id is dropped at the next compaction.
        """
        current = self._current()

        def get_tier(folder: str) -> tuple[int, str]:
            write_dir, _, partition = folder.partition("/")
            return write_dir.count(_MERGED_MARKER), partition

        tier_sizes = Counter(map(get_tier, current.folders))
        to_compact = {
            folder
            for folder in current.folders
            if tier_sizes[get_tier(folder)] >= MAX_APPENDS
        }
        if not to_compact:
            return self
        active_dirs = {folder.partition("/")[0] for folder in current.folders}
        self._known = _without_runs(
            current,
            {
                run
                for run, run_dir in current.writes_by_run.items()
                if run_dir not in active_dirs
            },
        )
        df = self._read(current, sorted(to_compact))
        marks = _MERGED_MARKER * (max(map(get_tier, to_compact))[0] + 1)
        if self._sort_by and not current.partition_by:
            df = df.repartitionByRange(self._sort_by)
        return self._write(
            df, None, keep=lambda folder: folder not in to_compact, marks=marks
        )

    def check_schema(self, df: DataFrame) -> None:
        """Raise `SchemaMismatchError` unless `df` has the table's column names and types, in any order."""
        schema = self._current().schema
        if schema is None:
            return
        expected = {column.simpleString() for column in StructType.fromJson(schema)}
        actual = {column.simpleString() for column in df.schema}
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.path.uri}: the new rows lack {sorted(expected - actual)} and add {sorted(actual - expected)}"
            )

    def unused_folders(self) -> list[str]:
        """List orphaned folders from replaced, dropped or uncommitted writes. Only delete them while no job runs."""
        current = self._current()
        data_path = self.path / "data"
        all_folders = [
            folder
            for write_dir in data_path.children()
            for folder in self._folders_of(current, write_dir)
        ]
        return [
            (data_path / folder).uri
            for folder in sorted(set(all_folders) - set(current.folders))
        ]

    def _current(self) -> _TableVersion:
        """Return the latest version, listing the version files only if the cached version is stale."""
        if self._version_file(self._known.number + 1).exists():
            self._known = self._load(
                int((self.path / "versions").children()[-1].removesuffix(".json"))
            )
        return self._known

    def _version_file(self, version_number: int) -> SharedPath:
        return self.path / "versions" / f"{version_number:08d}.json"

    def _load(self, version_number: int) -> _TableVersion:
        return _TableVersion(
            **json.loads(self._version_file(version_number).read_text())
        )

    def _read(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path.uri}")
        spark = self.path.spark
        data_path = self.path / "data"
        schema = StructType.fromJson(version.schema)
        if not folders:
            return spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = spark.read.schema(schema).options(
            basePath=data_path.uri, **_FORMAT_OPTIONS[version.file_format]
        )
        df = reader.load(
            [(data_path / folder).uri for folder in folders], version.file_format
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _write(
        self,
        df: DataFrame,
        run_id: str | None,
        keep: Callable[[str], bool],
        partition_by: str | None = None,
        marks: str = "",
    ) -> "Table":
        current = self._current()
        if run_id in current.writes_by_run:
            return self
        if (
            run_id
            and REVISION_SEPARATOR in run_id
            and (
                superseded := self.revision_of(run_id.partition(REVISION_SEPARATOR)[0])
            )
        ):
            current = _without_runs(current, {superseded})
        current = replace(current, partition_by=partition_by or current.partition_by)
        runs = current.writes_by_run
        if run_id and BATCH_SEPARATOR in run_id:
            runs = {
                run: run_dir
                for run, run_dir in runs.items()
                if run.split(BATCH_SEPARATOR)[0] != run_id.split(BATCH_SEPARATOR)[0]
            }
        write_dir = f"{WRITE_COLUMN}=w{marks}{uuid4().hex}"
        partition_columns = [current.partition_by] if current.partition_by else []
        if partition_columns:
            # Rebalance so that a small partition is written by one task and a large one is split across many.
            df = df.hint("rebalance", *partition_columns)
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_columns, self._sort_by)
        writer = (
            df.write.partitionBy(*partition_columns) if partition_columns else df.write
        )
        writer.save(
            (self.path / "data" / write_dir).uri,
            current.file_format,
            **_FORMAT_OPTIONS[current.file_format],
        )
        self._commit(
            current,
            schema=df.schema.jsonValue(),
            folders=[
                *filter(keep, current.folders),
                *self._folders_of(current, write_dir),
            ],
            writes_by_run=runs | ({run_id: write_dir} if run_id else {}),
            made_by=run_id,
        )
        return self

    def _folders_of(self, version: _TableVersion, write_dir: str) -> list[str]:
        if not version.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in (self.path / "data" / write_dir).children()
        ]

    def _commit(
        self, previous: _TableVersion, made_by: str | None = None, **changes
    ) -> None:
        version = replace(
            previous, number=previous.number + 1, made_by=made_by, **changes
        )
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self._known = version
        log.info("Wrote version %d of %s", version.number, self.path.uri)


class Warehouse:
    """The output folder of a job. Without a folder, it is a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.path = (
            SharedPath(spark, str(folder))
            if folder
            else new_shared_path(spark, "output")
        )

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sort_by: str | None = None,
    ) -> Table:
        return Table(self.path / name, partition_by, file_format, sort_by)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _without_runs(version: _TableVersion, run_ids: Collection[str]) -> _TableVersion:
    write_dirs = tuple(version.writes_by_run[run] for run in run_ids)
    return replace(
        version,
        folders=[
            folder for folder in version.folders if not folder.startswith(write_dirs)
        ],
        writes_by_run={
            run: run_dir
            for run, run_dir in version.writes_by_run.items()
            if run not in run_ids
        },
    )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
