import gzip
import re
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from gablemark.llm.warc import (
    DAMAGED,
    ByteRange,
    coalesce_ranges,
    index_files,
    read_records,
    write_archive,
)
from tests.llm.corpus import generate_text, table, with_clashing_columns, write_table
from tests.support import index_by_key, values

NOW = datetime(2024, 5, 6, 7, 8, 9)
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


def test_pages_round_trip_through_archive(spark, output):
    html_pages = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        FAKE_RECORD,
        generate_text(1, 400_000),
        *["hot " * 50] * 300,
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"/page/{page_id}", html)
            for page_id, html in enumerate(html_pages)
        ],
    )
    index_df = write_archive(pages_df, output, NOW, file_bytes=5000)
    original_ids = {3: 2} | dict.fromkeys(range(9, len(html_pages)), 8)
    assert values(read_records(index_df, output)) == [
        (
            page_id,
            f"/page/{page_id}",
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, html in enumerate(html_pages)
    ]
    assert index_df.select("file").distinct().count() > 10


def test_writes_standard_warc_file_with_correct_index_offsets(spark, output):
    pages_df = make_pages_df(
        spark, [(1, "http://a.example/é b\r\nX: y", "a" * 100), (2, None, "a" * 100)]
    ).coalesce(1)
    index = index_by_key(write_archive(pages_df, output, NOW), "page_id")
    data = Path(output, "records", index[1].file).read_bytes()
    assert sorted(re.findall(rb"WARC-Type: (\w+)", gzip.decompress(data))) == [
        b"response",
        b"revisit",
        b"warcinfo",
    ]
    response, revisit = (
        gzip.decompress(data[row.offset : row.offset + row.length]).decode()
        for row in (index[1], index[2])
    )
    header, _, block = response.partition("\r\n\r\n")
    assert header.startswith("WARC/1.1\r\n") and header.endswith(
        f"Content-Length: {len(block) - 4}"
    )
    assert "WARC-Target-URI: http://a.example/%C3%A9%20b%0D%0AX:%20y\r\n" in header
    assert (
        "WARC-Date: 2024-05-06T07:08:09Z" in header
        and f"sha256:{sha256(b'a' * 100).hexdigest()}" in header
    )
    assert (
        "WARC-Refers-To: " + re.search("<urn:uuid:.*>", header)[0] in revisit
        and "aaaa" not in revisit
    )


def test_filtered_index_reads_only_selected_byte_ranges(spark, output):
    html_pages = [generate_text(1, 100), generate_text(2, 100), generate_text(1, 100)]
    index_df = write_archive(
        make_pages_df(
            spark, [(page_id, "u", html) for page_id, html in enumerate(html_pages)]
        ).coalesce(1),
        output,
        NOW,
    )
    # Deliberately corrupt the middle record, and add an orphan file to simulate a failed task.
    corrupt_record = index_df.filter("page_id = 1").first()
    with Path(output, "records", corrupt_record.file).open("r+b") as file:
        file.seek(corrupt_record.offset + 50)
        file.write(b"damage")
    Path(output, "records", "lost.warc.gz").write_bytes(b"half a record")
    assert values(read_records(index_df.filter("page_id = 2"), output), "payload") == [
        html_pages[0].encode()
    ]
    with pytest.raises(Exception, match="zlib.error"):
        read_records(index_df, output).collect()
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), output, NOW)


def make_warc_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    """Build a synthetic, uncompressed WARC record formatted like third-party crawler output."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *extra_headers,
            f"CONTENT-LENGTH: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    content_type = "Content-Type:\r\n application/http; msgtype=response"
    payload = (generate_text(1, 300_000) + FAKE_RECORD).encode()
    first_file_records = [
        make_warc_record("warcinfo", b"software: other"),
        make_warc_record(
            "request", b"GET /a HTTP/1.1\r\n\r\n", content_type, "WARC-Target-URI: <a>"
        ),
        make_warc_record(
            "response",
            b"HTTP/1.1 200\n\n" + payload,
            content_type,
            "WARC-Target-URI: <a>",
            "WARC-Payload-Digest: sha1:A",
        ),
        make_warc_record("resource", b"x\r\n\r\ny", "WARC-Target-URI: b"),
    ]
    second_file_records = [
        make_warc_record(
            "revisit",
            b"HTTP/1.1 200",
            content_type,
            f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{digest}",
        )
        for url, digest in ("cA", "dB")
    ]
    (segment_dir := tmp_path / "crawl 100%" / "segment").mkdir(parents=True)
    for name, records in (
        ("first", first_file_records),
        ("second", second_file_records),
        ("empty", []),
    ):
        (segment_dir / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )

    index_df = index_files(spark, str(segment_dir.parent))
    assert values(read_records(index_df), "url", "record_type", "payload") == [
        (None, "warcinfo", b"software: other"),
        ("a", "request", b""),
        ("a", "response", payload),
        ("b", "resource", b"x\r\n\r\ny"),
        ("c", "revisit", payload),
        ("d", "revisit", None),
    ]
    revisits = values(
        index_df.filter("record_type = 'revisit'"),
        "url",
        "payload_digest",
        "payload_bytes",
    )
    assert revisits == [
        ("c", sha256(payload).hexdigest(), len(payload)),
        ("d", None, None),
    ]


def test_scanning_written_archive_reproduces_its_index(spark, output):
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"/{page_id}", generate_text(page_id % 7, 50))
            for page_id in range(-3, 40)
        ],
    )
    written_index_df = write_archive(pages_df, output, NOW, file_bytes=2000)
    scanned_index_df = index_files(spark, output)
    columns = [
        *(
            name
            for name in written_index_df.columns
            if name not in ("file", "payload_place")
        ),
        "payload_place.offset",
    ]
    assert values(
        scanned_index_df.filter("record_type != 'warcinfo'"), *columns
    ) == values(written_index_df, *columns)


def test_corrupt_file_tail_is_indexed_as_damaged_without_failing(spark, tmp_path):
    # The file tails are deliberately invalid: truncated, corrupted, many records in one gzip member, and uncompressed.
    record = make_warc_record("resource", b"text")
    valid_member = gzip.compress(record)
    invalid_tails = [
        valid_member[:-5],
        valid_member[:20] + b"damage" + valid_member[26:],
        gzip.compress(record * 50_000),
        record,
    ]
    for file_number, tail in enumerate(invalid_tails):
        (tmp_path / f"{file_number}.warc.gz").write_bytes(valid_member + tail)
    expected = [(DAMAGED, len(valid_member), len(tail)) for tail in invalid_tails] + [
        ("resource", 0, len(valid_member))
    ] * len(invalid_tails)
    assert values(
        index_files(spark, str(tmp_path)), "record_type", "offset", "length"
    ) == sorted(expected)
    (empty_dir := tmp_path / "empty").mkdir()
    assert read_records(index_files(spark, str(empty_dir))).collect() == []


def test_coalesces_nearby_byte_ranges():
    first, near, far, other_file = (
        ByteRange(*args)
        for args in [("a", 0, 10), ("a", 15, 10), ("a", 31, 5), ("b", 36, 5)]
    )
    assert list(coalesce_ranges([far, other_file, near, first, near], 5)) == [
        [first, near],
        [far],
        [other_file],
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, tmp_path):
    rows = [(page_id, None, "a" * 100) for page_id in (None, 0, 0, 5, 5)]
    archive_dir = str(tmp_path / "with space")
    empty_dir = str(tmp_path / "empty")
    actual = values(
        read_records(
            write_archive(make_pages_df(spark, rows), archive_dir, NOW), archive_dir
        ),
        "page_id",
        "url",
        "refers_to",
    )
    assert actual == [
        (page_id, "about:blank", 0 if page_id else None) for page_id, *_ in rows
    ]
    assert (
        read_records(
            write_archive(make_pages_df(spark, []), empty_dir, NOW), empty_dir
        ).collect()
        == []
    )
