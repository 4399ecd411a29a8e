"""The WARC file format (ISO 28500): serialize records, and recover records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_MARKER_BYTES = len(b"WARC/0.18\r\n")
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class Record(NamedTuple):
    """A parsed record. ``offset`` and ``length`` locate the record or its gzip member. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A skipped byte range, with the validation check that failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """A validation failure. ``offset`` is where the corrupt range begins, if later than the start of the read."""

    def __init__(self, reason: str, offset: int = 0):
        self.reason, self.offset = reason, offset


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Headers whose value is None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])


def recover_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield all valid records, uncompressed or in gzip members, and the corrupt ranges between them.

    After a failure, scanning resumes one byte past the start of the failed record, not at its declared end,
    because the length itself may be corrupt. Memory is bounded by ``max_record_bytes``, regardless of member size.
    """
    source = _BufferedFile(file)
    position = 0
    corrupt_range = None
    while magic := source.read(position, len(_GZIP_MAGIC)):
        read_entries = (
            _read_gzip_member if magic == _GZIP_MAGIC else _read_uncompressed_record
        )
        try:
            for entry in read_entries(source, position, max_record_bytes):
                if corrupt_range:
                    yield corrupt_range._replace(length=position - corrupt_range.offset)
                corrupt_range = None
                if isinstance(entry, int):
                    position = entry
                else:
                    yield entry
        except _CorruptRecordError as error:
            position = max(position, error.offset)
            corrupt_range = corrupt_range or CorruptRange(position, 0, error.reason)
            position = source.next_start(position + 1)
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


class _ByteSource:
    """A byte source that is scanned sequentially. Reading past the end returns fewer bytes than requested."""

    def read(self, offset: int, length: int) -> bytes:
        raise NotImplementedError

    def release(self, offset: int) -> None:
        """Signal that nothing before ``offset`` will be read again."""

    def next_start(self, offset: int) -> int:
        """Return the offset of the next candidate gzip member or version line, or the end offset if there is none."""
        while True:
            self.release(offset)
            chunk = self.read(offset, _STEP_BYTES + _MAX_MARKER_BYTES)
            if match := _RECORD_START_PATTERN.search(chunk):
                return offset + match.start()
            if len(chunk) <= _STEP_BYTES:
                return offset + len(chunk)
            offset += _STEP_BYTES


class _BufferedFile(_ByteSource):
    """A random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if (
            length > 0
            and not self._start <= offset <= self._start + len(self._buffer) - length
        ):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return (
            self._buffer[offset - self._start : offset - self._start + length]
            if length > 0
            else b""
        )


class _Member(_ByteSource):
    """The content of a gzip member, decompressed lazily up to the first error, which is recorded in ``damage``.

    ``offset`` is the file offset of the first byte not yet decompressed. A chunk that fails produces no output,
    so from ``careful_from`` onward the input is decompressed one byte at a time.
    """

    def __init__(self, file: _BufferedFile, offset: int, careful_from: float = inf):
        self.offset, self.damage = offset, None
        self._file = file
        self._careful_from = careful_from
        self._inflater = zlib.decompressobj(wbits=31)
        self._stop = 0
        self._buffer = bytearray()

    @property
    def has_ended(self) -> bool:
        return self._inflater.eof or self.damage is not None

    def read(self, offset: int, length: int) -> bytes:
        while self._stop < offset + length and not self.has_ended:
            self._inflate(_BUFFER_BYTES)
        start = offset - self._stop + len(self._buffer)
        return bytes(self._buffer[start : start + length])

    def release(self, offset: int) -> None:
        del self._buffer[: max(0, offset - self._stop + len(self._buffer))]

    def skipped_to(self, stop: float) -> "_Member":
        while self._stop < stop and not self.has_ended:
            self._inflate(min(_BUFFER_BYTES, stop - self._stop))
            self._buffer.clear()
        return self

    def _inflate(self, max_bytes: int) -> None:
        chunk = self._file.read(
            self.offset, max(1, min(_STEP_BYTES, self._careful_from - self.offset))
        )
        try:
            content = self._inflater.decompress(chunk, max_bytes)
        except zlib.error:
            self.damage = "bad_gzip"
            return
        self.offset += len(chunk) - len(
            self._inflater.unused_data or self._inflater.unconsumed_tail
        )
        self._buffer += content
        self._stop += len(content)
        if not (chunk or content or self._inflater.eof):
            self.damage = "truncated"


def _read_uncompressed_record(
    file: _BufferedFile, offset: int, max_record_bytes: int
) -> Iterator[Record | int]:
    """Yield the uncompressed record at ``offset``, followed by its end offset."""
    record, _ = _parse_record(file, offset, max_record_bytes)
    yield from (record, offset + record.length)


def _read_gzip_member(
    file: _BufferedFile, offset: int, max_record_bytes: int
) -> Iterator[Record | CorruptRange | int]:
    """Yield the records of the member at ``offset``, then its end offset. Report it as corrupt from its first failure on.

    A single-record member must pass the gzip checksum. In a corrupt multi-record member, each record is kept
    if its own digest can be verified.
    """
    content = full_scan = _Member(file, offset)
    content.read(_BUFFER_BYTES, 1)
    if not content.has_ended:
        full_scan = _Member(file, offset).skipped_to(inf)
    if full_scan.damage:
        content = _Member(file, offset, careful_from=full_scan.offset)

    position = 0
    last_valid_end = 0
    first_failure = None
    while content.read(position, 1):
        content.release(position)
        try:
            record, is_verified = _parse_record(content, position, max_record_bytes)
            if full_scan.damage and not (
                is_verified and (position or content.read(record.length, 5) == b"WARC/")
            ):
                raise _CorruptRecordError(full_scan.damage)
        except _CorruptRecordError as error:
            first_failure, position = first_failure or CorruptRange(
                position, 0, error.reason
            ), content.next_start(position + 1)
        else:
            position = last_valid_end = position + record.length
            yield record._replace(offset=offset, length=full_scan.offset - offset)

    if not last_valid_end and (first_failure or full_scan.damage):
        raise _CorruptRecordError(full_scan.damage or first_failure.reason)
    end = (
        _Member(file, offset).skipped_to(last_valid_end).offset
        if full_scan.damage
        else full_scan.offset
    )
    if first_failure and (
        first_failure.offset < last_valid_end or not full_scan.damage
    ):
        start = _Member(file, offset).skipped_to(first_failure.offset).offset
        yield CorruptRange(start, end - start, first_failure.reason)
    if full_scan.damage:
        raise _CorruptRecordError(full_scan.damage, end - 1)
    yield end


def _parse_record(
    source: _ByteSource, offset: int, max_record_bytes: int
) -> tuple[Record, bool]:
    """Return the record at ``offset`` and whether it has a digest that could be verified."""
    headers, block_start = _parse_headers(source, offset, max_record_bytes)
    if (length := int(headers["content-length"])) > max_record_bytes:
        raise _CorruptRecordError("too_large")
    if (
        terminator := source.read(block_start + length, len(_BLANK_LINE))
    ) != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "wrong_length"
        )
    record = Record(
        offset,
        block_start + length + len(terminator) - offset,
        headers,
        source.read(block_start, length),
    )
    if "warc-block-digest" in headers:
        return record, _verify_digest(record.block, headers["warc-block-digest"])
    has_payload = headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    return record, has_payload and _verify_digest(
        record.payload, headers.get("warc-payload-digest", "")
    )


def _parse_headers(
    source: _ByteSource, offset: int, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Return the headers of the record at ``offset`` and the start offset of its block."""
    head = source.read(offset, length := _STEP_BYTES)
    if not (version := _VERSION_LINE.match(head)):
        raise _CorruptRecordError("no_version_line")
    while True:
        end = head.find(_BLANK_LINE)
        # A truncated header runs into the version line of the next record.
        if _VERSION_LINE.search(
            head, version.end(), end + 2 if end >= 0 else len(head)
        ):
            raise _CorruptRecordError("bad_header")
        if end >= 0:
            break
        if len(head) < length or length >= max_bytes:
            raise _CorruptRecordError(
                "truncated" if len(head) < length else "too_large"
            )
        head = source.read(offset, length := min(8 * length, max_bytes))
    lines = _FOLDED_LINE.sub(
        " ", head[version.end() : end].decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    has_length = re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""))
    if not (
        has_length and "warc-type" in headers and all(colon for _, colon, _ in fields)
    ):
        raise _CorruptRecordError("bad_header")
    return headers, offset + end + len(_BLANK_LINE)


def _verify_digest(content: bytes, labelled_digest: str) -> bool:
    """Verify a base32 or hex digest, raising on a mismatch. Return False if the algorithm is unsupported."""
    label, _, expected = labelled_digest.partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise _CorruptRecordError("wrong_digest")
    return True
