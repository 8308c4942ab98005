"""Tests for ARC and WARC archives. All captures are synthetic, and some files are intentionally corrupted."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from ordermill.llm import archives
from ordermill.llm.arc import read_arc
from ordermill.llm.archive_files import ArchiveError, relative_name
from ordermill.llm.archives import convert_arc, read_warc, resolve_revisits
from ordermill.llm.queries import archived_pages
from ordermill.llm.warc import format_record, read_records
from ordermill.sources.formats import ControlTotalError
from tests.support import read_rows, collect_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url: str,
    content: bytes,
    version: int = 1,
    year: int = 1999,
    content_type: str = "text/html",
) -> bytes:
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {year}0102030405 {content_type} {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file_header(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Example\nURL IP-address\n".encode(), version
    )


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    return expected


@pytest.fixture
def namesakes(tmp_path):
    """Write ARC files with the same name to different directories, each with its relative path as the payload."""
    paths = [
        "a.arc",
        "sub/a.arc",
        "sub/deeper 100%/a.arc",
        "year=1999/a.arc",
        "year=2000/a.arc",
    ]
    for path in paths:
        (tmp_path / "old" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old" / path).write_bytes(
            make_arc_file_header(1)
            + make_arc_record("http://a/", HTTP_HEADER + path.encode())
        )
    return paths


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_by_version_and_content_by_length(version):
    embedded_record = b"\n" + make_arc_record("http://inner.example/", b"x", version)
    body = make_arc_record(
        "http://a.example/b c",
        embedded_record,
        version,
        content_type="text/html; charset=x",
    )
    file_header, record = read_arc(io.BytesIO(make_arc_file_header(version) + body))
    assert file_header.describes_file and record.offset == len(
        make_arc_file_header(version)
    )
    assert (record.url, record.ip, record.content_type) == (
        "http://a.example/b c",
        "192.0.2.7",
        "text/html; charset=x",
    )
    assert (record.date.isoformat(), record.content) == (
        "1999-01-02T03:04:05",
        embedded_record,
    )


def test_preserves_corrupt_data_without_affecting_other_records():
    content = (
        make_arc_file_header(1)
        + b"no header\n\xff\n"
        + make_arc_record("http://a/", b"whole")
        + make_arc_record("http://b/", b"cut off")
    )
    records = list(read_arc(io.BytesIO(content[:-5])))[1:]
    expected = [
        (None, b"no header\n\xff\n", False),
        ("http://a/", b"whole", False),
        ("http://b/", b"cut", True),
    ]
    assert [
        (record.url, record.content, record.is_truncated) for record in records
    ] == expected


@pytest.mark.parametrize(
    "content",
    [b"plain text\n", make_arc_record("http://a/", b"x"), make_arc_file_header(3)],
)
def test_rejects_invalid_arc_files(content):
    with pytest.raises(ArchiveError):
        list(read_arc(io.BytesIO(content)))


def test_warc_record_is_serialized_per_spec_and_validated_on_read():
    record = format_record({"WARC-Type": "resource", "WARC-IP-Address": None}, b"abc")
    assert record == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    for corrupt_record in (record.replace(b"abc", b"abd"), record[:-3], b"x" + record):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_conversion_deduplicates_payloads_without_data_loss(spark, tmp_path):
    page = "<p>é😀</p>\r\n\r\nWARC/1.1".encode()
    large_payload = bytes(range(256)) * 12_000
    v1_records = [
        make_arc_file_header(1),
        make_arc_record("http://late/", HTTP_HEADER + page, year=2001),
        make_arc_record("dns:a", b"a. 1 IN A 192.0.2.7"),
    ]
    v1_records += [make_arc_record("http://empty/", HTTP_HEADER)] * 2 + [
        make_arc_record("http://large/é x", HTTP_HEADER + large_payload),
        b"damage\n",
    ]
    v2_records = [
        make_arc_file_header(2),
        make_arc_record("http://early/", HTTP_HEADER + page, 2),
        make_arc_record("http://tied/", HTTP_HEADER + page, 2),
    ]
    (arc_dir := tmp_path / "old crawl").mkdir()
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    records_df = resolve_revisits(
        read_warc(spark, convert_arc(spark, str(arc_dir), tmp_path / "new"))
    )
    actual_df = records_df.selectExpr(
        "record_type",
        "url",
        "coalesce(payload, original.payload)",
        "original.url AS first",
    )
    assert sorted(collect_tuples(actual_df.filter("record_type <> 'warcinfo'"))) == [
        ("metadata", None, b"damage\n", None),
        ("resource", "dns:a", b"a. 1 IN A 192.0.2.7", None),
        ("response", "http://early/", page, None),
        ("response", "http://empty/", b"", None),
        ("response", "http://empty/", b"", None),
        ("response", "http://large/%C3%A9%20x", large_payload, None),
        ("revisit", "http://late/", page, "http://early/"),
        ("revisit", "http://tied/", page, "http://early/"),
    ]
    assert len(set(collect_tuples(records_df, "record_id"))) == 10

    warc_bytes = (tmp_path / "new/two.arc.gz.warc.gz").read_bytes()
    [(fields, _)] = read_records(
        io.BytesIO(zlib.decompressobj(31).decompress(warc_bytes))
    )
    assert (fields["warc-type"], fields["warc-date"]) == (
        "warcinfo",
        "1999-01-02T03:04:05Z",
    )
    convert_arc(spark, str(arc_dir), tmp_path / "again")
    assert (tmp_path / "again/two.arc.gz.warc.gz").read_bytes() == warc_bytes
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(arc_dir), tmp_path / "new")


def test_empty_input_yields_no_records_and_corrupt_file_fails_without_output(
    spark, tmp_path
):
    (arc_dir := tmp_path / "old").mkdir()
    assert read_warc(spark, convert_arc(spark, str(arc_dir))).count() == 0
    (arc_dir / "broken.arc.gz").write_bytes(
        gzip.compress(make_arc_file_header(1))[:-12]
    )
    with pytest.raises(PythonException, match="broken.arc.gz"):
        convert_arc(spark, str(arc_dir), tmp_path / "new")
    assert not (tmp_path / "new").exists()


def test_preserves_records_with_subdirectories_and_duplicate_file_names(
    spark, tmp_path, namesakes
):
    records_df = read_warc(
        spark, convert_arc(spark, str(tmp_path / "old"), tmp_path / "new")
    )
    actual = collect_tuples(
        records_df.filter("record_type = 'response'"), "path", "payload"
    )
    assert sorted(actual) == [
        (f"file:{tmp_path}/new/{path}.warc.gz", path.encode()) for path in namesakes
    ]
    assert len(set(collect_tuples(records_df, "record_id"))) == 2 * len(namesakes)


def test_missing_output_file_fails_control_total_check(
    spark, tmp_path, namesakes, monkeypatch
):
    monkeypatch.setattr(
        archives, "_warc_name", lambda root, path: "overwritten.warc.gz"
    )
    with pytest.raises(ControlTotalError, match="'files': 5.*'files': 1"):
        convert_arc(spark, str(tmp_path / "old"), tmp_path / "new")
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize(
    "root, name", [("x", "19/a.arc"), ("x/1*", "19/a.arc"), ("x/19/a.arc", "a.arc")]
)
def test_file_name_is_relative_to_input_root(root, name):
    assert relative_name(f"s3://b/{root}", "s3://b/x/19/a.arc") == name


def test_crawl_pages_round_trip_through_conversion(spark, typical, tmp_path):
    pages = [tuple(row.values()) for row in read_rows(typical, "pages")]
    pages += [
        (10_002, "http://a/", None),
        (10_001, "http://a/", ""),
        (-5, *pages[9][1:]),
    ]
    for version in (1, 2):
        captures = (
            make_arc_record(
                url,
                f"HTTP/1.1 200 OK\r\nx-page-id: {page_id}\r\n\r\n{html or ''}".encode(),
                version,
            )
            for page_id, url, html in pages[version - 1 :: 2]
        )
        (tmp_path / f"{version}.arc").write_bytes(
            make_arc_file_header(version) + b"".join(captures)
        )
    assert sorted(collect_tuples(archived_pages(spark, tmp_path))) == expected_records(
        pages
    )
