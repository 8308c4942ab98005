"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files.

Payloads are never shuffled. A first pass indexes the records by payload hash, Spark selects the original record
for each payload, and a second pass converts each file in the task that reads it. One task streams one file.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import warc
from ordermill.llm.arc import ArcRecord, read_arc
from ordermill.llm.archive_files import open_archive, relative_name, write_archive
from ordermill.llm.workers import BATCH_BYTES, prepare_workers
from ordermill.operators.joins import skew_join
from ordermill.sources.formats import ControlTotalError
from ordermill.sources.paths import StoragePath
from ordermill.sources.scratch import (
    Output,
    materialize_with_metrics,
    resolve_output_folder,
)

ARC_INDEX_SCHEMA = (
    "path string, number long, record_id string, url string, date string, http_headers string, "
    "payload_bytes long, payload_hash binary"
)
WARC_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, refers_to string, "
    "payload_digest string, truncated string, http_headers string, payload_bytes long, payload binary"
)
ROW_BYTES = 1_000

_URL_SAFE = re.sub('[<>"]', "", string.punctuation)
_MEDIA_TYPE = re.compile(r"[\w.+-]+/[\x20-\x7e]+", re.ASCII)
_ADDRESS = re.compile(
    r"(?!0\.0\.0\.0)\d+(\.\d+){3}|[0-9a-fA-F:]*:[0-9a-fA-F:.]+", re.ASCII
)


def convert_arc(
    spark: SparkSession,
    folder: str | StoragePath,
    output: Output = None,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 1,
    level: int = 3,
) -> StoragePath:
    """Convert each plain or gzipped ARC file under ``folder`` to ``.warc.gz`` and return the output folder.

    The directory structure is preserved. As usual in Spark, names starting with ``_`` or ``.`` are ignored.

    The ARC file header becomes a ``warcinfo`` record, an HTTP capture a ``response``, any other capture a
    ``resource``, and unparseable bytes a ``metadata`` record, so no data is lost. Record ids are deterministic,
    derived from the file's path relative to ``folder`` and the record's offset, URL and date.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is kept and the
    rest become ``revisit`` records. They are ordered by ``precedence``, an expression over ``url``, ``date`` and
    ``http_headers``, with nulls last and ties broken by file and position. Truncated records are not deduplicated.

    ``output`` must not exist. It is committed by renaming a staging folder once the file and record counts have been
    reconciled with the input. Non-ARC files and files with corrupt compression raise an error naming the file. An
    empty ``folder`` produces no archives. ``level`` is the gzip compression level.
    """
    output_dir = resolve_output_folder(spark, output, "warc")
    if output_dir.exists():
        raise FileExistsError(f"{output_dir} already exists")
    staging_dir = StoragePath(spark, f"{output_dir.qualified}.draft-{uuid.uuid4().hex}")
    staging_path = staging_dir.qualified
    root = StoragePath(spark, folder).qualified

    def convert_file(rows: pa.Table) -> pa.Table:
        path = rows["path"][0].as_py()
        name = _warc_name(root, path)
        originals = dict(zip(rows["number"].to_pylist(), rows["original"].to_pylist()))
        with open_archive(path) as stream:
            records = (
                _to_warc_record(name, record, originals.get(n))
                for n, record in enumerate(read_arc(stream))
            )
            return pa.table(
                {"records": [write_archive(f"{staging_path}/{name}", records, level)]}
            )

    is_first_record = col("number") == 0
    scan_df = _scan_files(
        spark,
        folder,
        lambda path: _index_rows(path, _warc_name(root, path)),
        ARC_INDEX_SCHEMA,
    )
    index_df, input_counts = materialize_with_metrics(
        scan_df, files=count_if(is_first_record), records=count("*")
    )
    records_written = (
        _find_revisits(
            index_df,
            col(precedence) if isinstance(precedence, str) else precedence,
            min_revisit_bytes,
        )
        .unionByName(
            index_df.where(is_first_record).select("path", "number"),
            allowMissingColumns=True,
        )
        .repartition(max(input_counts["files"], 1), "path")
        .groupBy("path")
        .applyInArrow(convert_file, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    (staging_dir / "_receipt.json").create_json(input_counts)
    output_counts = {
        "files": _files(spark, staging_dir).count(),
        "records": records_written or 0,
    }
    if output_counts != input_counts:
        raise ControlTotalError(
            f"{folder} has {input_counts}, but the conversion gave {output_counts}"
        )
    staging_dir.move_to(output_dir)
    return output_dir


def _find_revisits(
    index_df: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    """Return ``(path, number, original)`` for each response that duplicates an original's payload."""
    eligible = index_df.where(
        col("payload_hash").isNotNull() & (col("payload_bytes") >= min_bytes)
    )
    sort_key = struct(precedence.isNull(), precedence, "path", "number")
    originals = (
        eligible.groupBy("payload_hash")
        .agg(
            min_by(struct("record_id", "url", "date"), sort_key).alias("original"),
            count("*").alias("records"),
        )
        .where(col("records") > 1)
    )
    revisits = skew_join(eligible, originals, "payload_hash").where(
        col("record_id") != col("original.record_id")
    )
    return revisits.select("path", "number", "original")


def _warc_name(root: str, path: str) -> str:
    return f"{relative_name(root, path)}.warc.gz"


def _build_identity_fields(warc_name: str, record: ArcRecord) -> dict:
    """Return a record's id, URL and date in WARC format."""
    url = record.url and quote(record.url, safe=_URL_SAFE, errors="surrogateescape")
    date = f"{record.date.isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{warc_name} {record.offset} {url} {date}"
    )
    return {"record_id": f"<{record_id.urn}>", "url": url, "date": date}


def _index_rows(path: str, warc_name: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record_number, record in enumerate(read_arc(stream)):
            http_headers, payload = warc.split_http(record.content)
            is_complete_response = (
                http_headers and record.url and not record.is_truncated
            )
            yield {
                "number": record_number,
                **_build_identity_fields(warc_name, record),
                "http_headers": http_headers.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_hash": (
                    hashlib.sha256(payload).digest() if is_complete_response else None
                ),
            }


def _to_warc_record(warc_name: str, record: ArcRecord, original: dict | None) -> bytes:
    identity = _build_identity_fields(warc_name, record)
    block = record.content
    http_headers, payload = warc.split_http(block)
    capture_fields = {
        "WARC-Target-URI": identity["url"],
        "WARC-IP-Address": record.ip if _ADDRESS.fullmatch(record.ip or "") else None,
        "WARC-Payload-Digest": warc.digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
    }
    if record.describes_file:
        record_type = "warcinfo"
        content_type = "text/plain"
        fields = {"WARC-Filename": posixpath.basename(warc_name)}
    elif record.url is None:
        record_type = "metadata"
        content_type = ""
        fields = {}
    elif not http_headers:
        record_type = "resource"
        content_type = record.content_type
        fields = capture_fields
    elif original is None:
        record_type = "response"
        content_type = warc.HTTP_RESPONSE
        fields = capture_fields
    else:
        record_type = "revisit"
        content_type = warc.HTTP_RESPONSE
        block = http_headers
        fields = capture_fields | {
            "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
    }
    content_type = (
        content_type
        if _MEDIA_TYPE.fullmatch(content_type)
        else "application/octet-stream"
    )
    return warc.format_record(
        {**required_fields, **fields, "Content-Type": content_type}, block
    )


def read_warc(
    spark: SparkSession, folder: str | StoragePath, payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``folder``, returning one ``WARC_RECORD_SCHEMA`` row per record.

    Digests are recomputed from the payloads read. A revisit has no payload, only its declared digest; see
    ``resolve_revisits``. With ``payloads=False`` the payload column is null, which avoids the transfer to Spark.
    """

    def read_rows(path: str) -> Iterator[dict]:
        with open_archive(path) as stream:
            for fields, block in warc.read_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_headers, payload = (
                    warc.split_http(block) if is_http else (b"", block)
                )
                is_revisit = fields.get("warc-type") == "revisit"
                yield {
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": (
                        fields.get("warc-payload-digest")
                        if is_revisit
                        else warc.digest(payload)
                    ),
                    "truncated": fields.get("warc-truncated"),
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": None if is_revisit else len(payload),
                    "payload": payload if payloads and not is_revisit else None,
                }

    return _scan_files(spark, folder, read_rows, WARC_RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("url", "payload_bytes", "payload")
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to (null for other records).

    ``records`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    resolved = records.where(is_revisit).join(responses, "refers_to", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _scan_files(
    spark: SparkSession, folder: str | StoragePath, rows_of: Callable, columns: str
) -> DataFrame:
    """Return the rows from ``rows_of(path)`` for each file in ``folder``. Spark partitions the files by size."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in rows_of(path):
                rows.append({"path": path, **row})
                buffered_bytes += (
                    ROW_BYTES
                    + len(row["http_headers"])
                    + len(row.get("payload") or b"")
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    prepare_workers(spark)
    return _files(spark, folder).mapInArrow(scan_partition, columns)


def _files(spark: SparkSession, folder: str | StoragePath) -> DataFrame:
    """Recursively list the ``path`` of each file under ``folder``, excluding hidden and empty files."""
    return spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
