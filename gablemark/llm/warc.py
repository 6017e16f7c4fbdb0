"""Write pages to indexed WARC archives, and read selected records without a full scan.

An archive is a directory on storage shared by all executors::

    <archive_dir>/records/<unique name>.warc.gz
    <archive_dir>/index/part-*.parquet

The index is the source of truth for an archive's contents. Each task attempt writes its own files, and Spark commits
the index rows of only one attempt, so executor loss can leave an orphan file but no missing or duplicate records. Tasks
access the record files through PyArrow, which supports mounted file systems, HDFS, S3, GCS and Azure.

Files written by a crawler can be read in the same way after a one-time scan with `index_files`.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, islice
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gablemark.llm import warc_records
from gablemark.llm.batches import slice_by_size
from gablemark.llm.warc_records import RESPONSE, REVISIT, Capture
from gablemark.operators.joins import salted_join
from gablemark.session import shuffle_partitions
from gablemark.storage.paths import SharedPath
from gablemark.storage.scratch import materialize

# Smaller payloads are not deduplicated, because the revisit headers would take more space than the payload.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 1 << 16

# Record type of the index row that covers the unreadable remainder of a corrupt file.
DAMAGED = "damaged"

_REGION_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 23
_INDEX_ROWS_PER_BATCH = 10_000

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_ENTRY_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        **_LOCATION_FIELDS,
    }
)
_INDEX_SCHEMA = _ENTRY_SCHEMA.append(
    pa.field("payload_place", pa.struct(_LOCATION_FIELDS))
)
_SCAN_SCHEMA = _ENTRY_SCHEMA.append(pa.field("stated_digest", pa.string()))
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of (integer `page_id`, `url`, `html`) to a new archive, and return its index.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least `MIN_REVISIT_BYTES` are
    deduplicated: the lowest page id is written as a response and the others as revisit records. Duplicate rows produce
    duplicate records. A row with a null id is always a response, and a null or empty URL is archived as about:blank.
    Other columns are ignored, and empty input produces an empty index. Raises FileExistsError if `archive_dir` already
    contains an index.
    """
    root = SharedPath(pages.sparkSession, str(archive_dir))
    if (root / "index").exists():
        raise FileExistsError((root / "index").uri)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    # Join only the revisits to the payloads. As long as the revisits can be broadcast, the payloads are not shuffled.
    records = captures.join(
        materialize(_find_revisits(captures)), ["page_id", "payload_digest"], "left"
    )
    date = warc_records.format_date(captured_at)
    write_partition = partial(
        _write_files,
        (root / "records").qualified_uri(),
        date,
        file_bytes,
        compression_level,
    )
    entries = materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_ENTRY_SCHEMA))
    )
    _with_payload_location(entries).write.parquet((root / "index").uri)
    return read_index(pages.sparkSession, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index, which has one row per record.

    Metadata is in `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and `payload_bytes`. `file`, `offset`
    and `length` locate the record, and `payload_place` locates the record that contains its payload.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (SharedPath(spark, str(archive_dir)) / "index").uri
    )


def index_files(spark: SparkSession, path: str) -> DataFrame:
    """Index `.warc.gz` files from any tool, with the same schema as `read_index`. `path` is a directory or glob.

    Records of every type are indexed, and `file` is a fully qualified URI. The digest is the SHA-256 of the payload. A
    revisit resolves to the first response that declares the same digest; if there is none, its digest, size and
    `payload_place` are null. Everything from a file's first corrupt record onward becomes a single `DAMAGED` row, and
    other files are unaffected. Empty files produce no rows. Files are scanned in parallel, each one record at a time.
    Write the result to storage to reuse it after the application ends.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    file_sizes = files.select(F.col("_metadata.file_path").alias("file"), "length")
    entries = materialize(
        file_sizes.mapInArrow(_scan_files, from_arrow_schema(_SCAN_SCHEMA))
    )

    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    payload_cols = ["payload_place", "payload_digest", "payload_bytes"]
    non_revisits = entries.where(~is_revisit).withColumn(
        "payload_place", F.struct(*_LOCATION_FIELDS)
    )
    responses_by_digest = non_revisits.where(F.col("record_type") == RESPONSE).groupBy(
        "stated_digest"
    )
    originals = responses_by_digest.agg(
        F.min(F.struct(*payload_cols)).alias("first")
    ).select("stated_digest", "first.*")
    revisits = salted_join(
        entries.where(is_revisit).drop(*payload_cols),
        originals,
        ["stated_digest"],
        "offset",
        "left",
    )
    return non_revisits.unionByName(revisits).select(*_INDEX_SCHEMA.names)


def read_records(
    index_rows: DataFrame, archive_dir: str | None = None, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for `index_rows`, returning `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    `archive_dir` is the directory passed to `write_archive`, or None for rows from `index_files`. All values are read
    from the record files. A revisit gets the payload of its response, even if that is not in `index_rows`, or null if
    it has no response. Returns one row per input row. Records at most `max_gap` bytes apart are coalesced into one
    read. A corrupt record fails the job.
    """
    spark = index_rows.sparkSession
    prefix = (
        (SharedPath(spark, str(archive_dir)) / "records").qualified_uri() + "/"
        if archive_dir
        else ""
    )
    # Set the partition count explicitly, or Spark would size partitions by the small index rows and use too few tasks.
    return (
        index_rows.select(
            F.struct(*_LOCATION_FIELDS).alias("place"), "payload_place", "payload_bytes"
        )
        .repartition(
            shuffle_partitions(spark),
            "place.file",
            F.floor(F.col("place.offset") / _REGION_BYTES),
        )
        .sortWithinPartitions("place.file", "place.offset")
        .mapInArrow(
            partial(_read_files, prefix, max_gap), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int
) -> Iterator[list[ByteRange]]:
    """Deduplicate and sort byte ranges, then group nearby ranges in the same file into reads of bounded size."""
    group = []
    for byte_range in sorted(set(ranges)):
        if group and (
            byte_range.file != group[0].file
            or byte_range.offset - group[-1].end > max_gap
            or byte_range.end - group[0].offset > _CHUNK_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the `page_id` and `payload_digest` of each revisit, with the id and URL of its `original`."""
    candidates = captures.where(
        (F.col("payload_bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()
    )
    digests = materialize(candidates.select("page_id", "url", "payload_digest"))
    originals = (
        digests.groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    duplicates = salted_join(
        digests.drop("url"), originals, ["payload_digest"], "page_id"
    )
    return (
        duplicates.where("page_id > original.page_id")
        .select("page_id", "payload_digest", "original")
        .distinct()
    )


def _with_payload_location(entries: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type") == REVISIT
    join_keys = ["refers_to", "payload_digest"]
    responses = entries.where(~is_revisit).withColumn(
        "payload_place", F.struct(*_LOCATION_FIELDS)
    )
    locations = responses.withColumn("refers_to", F.col("page_id")).groupBy(*join_keys)
    locations = locations.agg(F.min("payload_place").alias("payload_place"))
    return responses.unionByName(
        salted_join(entries.where(is_revisit), locations, join_keys, "page_id", "left")
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Only the S3 scheme needs translating."""
    return FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if uri.startswith("s3a:") else uri
    )


def _write_files(
    uri: str, date: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = _resolve_file_system(uri)
    rows = chain.from_iterable(_chunk_rows(batches))
    entries = []
    for first_row in rows:
        fs.create_dir(records_dir)
        file_name = f"{uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{records_dir}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(warc_records.encode_info(file_name, date, level))
            for row in chain([first_row], rows):
                capture = Capture(row["page_id"], row["url"], row["payload_digest"])
                original = row["original"] and Capture(
                    **row["original"], digest=capture.digest
                )
                record = warc_records.encode_capture(
                    capture, row.pop("payload"), original, date, level
                )
                metadata = {
                    "record_type": REVISIT if original else RESPONSE,
                    "refers_to": original and original.page_id,
                }
                entries.append(
                    {
                        **row,
                        **metadata,
                        "file": file_name,
                        "offset": offset,
                        "length": len(record),
                    }
                )
                offset += file.write(record)
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
                if offset >= file_bytes:
                    break
    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (row for batch in batches for row in batch.to_pylist())
    entries = chain.from_iterable(
        _scan_file(row["file"], row["length"]) for row in files
    )
    while rows := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _scan_file(uri: str, size: int) -> Iterator[dict]:
    (fs, path), offset = _resolve_file_system(uri), 0
    with fs.open_input_stream(path, compression=None, buffer_size=_CHUNK_BYTES) as file:
        try:
            for length, headers, payload in warc_records.scan(file):
                yield {
                    **warc_records.extract_metadata(headers),
                    **ByteRange(uri, offset, length)._asdict(),
                    "payload_digest": sha256(payload).hexdigest(),
                    "payload_bytes": len(payload),
                    "stated_digest": headers.get("warc-payload-digest"),
                }
                offset += length
        except (zlib.error, ValueError):
            yield {
                "record_type": DAMAGED,
                **ByteRange(uri, offset, size - offset)._asdict(),
            }


def _read_files(
    prefix: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _chunk_rows(batches):
        range_pairs = [
            [
                row[name] and ByteRange(**row[name])
                for name in ("place", "payload_place")
            ]
            for row in rows
        ]
        decoded = dict(
            _read_ranges(
                prefix, filter(None, chain.from_iterable(range_pairs)), max_gap
            )
        )
        records = [
            warc_records.extract_metadata(decoded[record_range][0])
            | {"payload": payload_range and decoded[payload_range][1]}
            for record_range, payload_range in range_pairs
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_ranges(
    prefix: str, ranges: Iterable[ByteRange], max_gap: int
) -> Iterator[tuple[ByteRange, tuple]]:
    for file_name, range_groups in groupby(
        coalesce_ranges(ranges, max_gap), lambda group: group[0].file
    ):
        fs, path = _resolve_file_system(prefix + file_name)
        with fs.open_input_file(path) as file:
            for range_group in range_groups:
                start = range_group[0].offset
                data = memoryview(file.read_at(range_group[-1].end - start, start))
                yield from (
                    (r, warc_records.decode(data[r.offset - start : r.end - start]))
                    for r in range_group
                )


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["payload_bytes"].fill_null(0).to_numpy(), _CHUNK_BYTES
        ):
            yield batch[row_slice].to_pylist()
