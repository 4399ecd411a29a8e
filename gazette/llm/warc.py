"""Write web pages to WARC archives, and read archives with a corruption-tolerant reader."""

import base64
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gazette.files import Folder
from gazette.llm.frames import rebalance_partitions
from gazette.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
    sha1_base32,
)
from gazette.llm.words import blocks
from gazette.operators.skew import join_skewed_aggregate
from gazette.workspace import write_with_metrics, stage, materialize

# A task rolls over to a new archive once this many bytes are written.
ARCHIVE_BYTES = 256 << 20

# Default limit on the record size that the reader holds in memory, used when the largest written size is unknown.
MAX_RECORD_BYTES = 512 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters that would end a header line, be trimmed from it, or make it look like the start of the next record.
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]|(?<=WARC/\d)\.(?=\d\d?\Z)")
_BATCH_BYTES = 8 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "largest_record": pa.int64(),
    }
)
_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``, each in its own gzip member, into a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as the response and the others as revisits of it. A null html becomes an empty payload, a null or empty url
    becomes ``about:blank``, and spaces and control characters in urls are percent-encoded. Null ids sort first.
    Duplicate rows produce duplicate records. Returns the folder's ``index`` table, which has each archive's
    ``name, n_records, n_bytes`` and the uncompressed size of its ``largest_record``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = rebalance_partitions(pages, "page_id").select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    df = df.withColumn("digest", F.unhex(F.sha1("payload")))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .select(
            "digest",
            F.col("original.page_id").alias("original_id"),
            F.col("original.url").alias("original_url"),
        )
    )
    # Sort so that a retried task writes the same files under the same names.
    records = join_skewed_aggregate(
        df, originals, ["digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = Folder.at(pages.sparkSession, folder).uri
    archives = records.mapInArrow(
        partial(_write_archives, uri, timestamp, archive_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return materialize(archives, f"{uri}/index")


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per valid record or quarantined byte range.

    A record must pass the gzip checksum and validation of its version line, header, length and digest.
    Otherwise the reader resynchronizes at the next gzip member or version line that does, and reports the skipped
    bytes as a row with only ``path, offset, length`` and the failed check as ``damage``. Records over
    ``max_record_bytes`` are reported too. In a corrupt multi-record member, records with a verified digest are kept.
    ``payload_digest`` is computed from the payload as read; both are null for revisits. Files are streamed.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.load(str(folder)).select("path")
    return paths.mapInArrow(
        partial(_read_archives, max_record_bytes), from_arrow_schema(_ENTRIES_SCHEMA)
    )


def verify_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the output of ``write_warc``, with ``payload_bytes`` in place of each payload.

    The reader's size limit is the largest record written. Quarantined byte ranges are stored in a new ``gaps``
    table in the folder. Raises ``RuntimeError`` if the number of valid records does not match the index.
    """
    index = spark.read.parquet(f"{folder}/index")
    n_written, max_record_bytes = index.agg(
        F.zeroifnull(F.sum("n_records")), F.zeroifnull(F.max("largest_record"))
    ).first()
    entries = read_warc(spark, folder, max_record_bytes).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    entries, n_read = write_with_metrics(
        stage, entries.drop("payload"), "warc-entries", F.count_if(F.isnull("damage"))
    )
    materialize(get_quarantined_gaps(entries), f"{folder}/gaps")
    if n_read != n_written:
        raise RuntimeError(
            f"{n_written} records were written, but {n_read} read back. See {folder}/gaps."
        )
    return entries


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_warc`` skipped."""
    return entries.where(F.isnotnull("damage")).select(
        "path", "offset", "length", "damage"
    )


def resolve_revisits(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the valid records, filling each revisit with its response's ``columns`` and page id (as ``refers_to``).

    These are null if the response is missing. ``entries`` is scanned more than once and should be staged.
    """
    records = entries.where(F.isnull("damage"))
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max(F.struct("page_id", *columns)).alias("response"))
    )
    response_columns = {name: F.col("response")[name] for name in columns} | {
        "refers_to": F.col("response.page_id")
    }
    revisits = join_skewed_aggregate(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    ).withColumns(response_columns)
    return records.where(~is_revisit).unionByName(
        revisits.drop("response"), allowMissingColumns=True
    )


def _write_archives(
    uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in blocks(batches, "payload") for page in batch.to_pylist())
    records = (_build_page_record(page, date) for page in pages)
    for archive_number, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():06}-{archive_number:04}.warc.gz"
        n_records = 0
        n_bytes = 0
        largest_record_bytes = 0
        with Folder(uri).create(name) as stream:
            for record in chain([first_record], records):
                n_bytes += stream.write(zlib.compress(record, level=3, wbits=31))
                n_records, largest_record_bytes = n_records + 1, max(
                    largest_record_bytes, len(record)
                )
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            [[name], [n_records], [n_bytes], [largest_record_bytes]], _INDEX_SCHEMA
        )


def _build_page_record(page: dict, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if page["original_id"] in (None, page["page_id"]):
        return serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original_id"], digest),
        "WARC-Refers-To-Target-URI": _escape_header_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_header)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _escape_header_uri(url: str | None) -> str:
    return (
        _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else "about:blank"
    )


def _read_archives(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        folder, name = posixpath.split(path)
        with Folder(folder).open(name) as file:
            for entry in recover_records(file, max_record_bytes):
                rows.append(
                    {"path": path, "offset": entry.offset, "length": entry.length}
                    | _entry_to_dict(entry)
                )
                n_bytes += (
                    1024
                    + len(rows[-1].get("payload", b""))
                    + len(rows[-1].get("url") or "")
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)


def _entry_to_dict(entry: Record | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return {"damage": entry.reason}
    headers = entry.headers
    page_id = re.fullmatch(r"-?[0-9]{1,19}", headers.get("page-id", "")) and int(
        headers["page-id"]
    )
    fields = {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": page_id if page_id is None or -(2**63) <= page_id < 2**63 else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
    }
    if headers["warc-type"] == "revisit":
        return fields
    return fields | {
        "payload": (payload := entry.payload),
        "payload_digest": sha1_base32(payload),
    }
