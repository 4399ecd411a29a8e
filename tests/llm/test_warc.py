"""Tests for WARC round trips and record recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazette.llm import jobs
from gazette.llm.warc import (
    get_quarantined_gaps,
    read_warc,
    resolve_revisits,
    verify_archives,
    write_warc,
)
from gazette.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from tests.llm.made_up import table
from tests.support.compare import read_table, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"

# Each block embeds gzip magic bytes and a WARC version line to mimic member and record boundaries.
BLOCKS = [
    random.Random(size).randbytes(size) + b"\x1f\x8b\x08\r\n\r\nWARC/1.1\r\n"
    for size in (1, 90, 20_000, 7, 300)
]
UNCOMPRESSED_RECORDS = [
    serialize_record({"WARC-Type": "resource"}, block) for block in BLOCKS
]
RECORDS_BY_COMPRESSION = {
    "plain": UNCOMPRESSED_RECORDS,
    "gzip": [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS],
}


def salvage_records(
    content: bytes, max_record_bytes: int = 1 << 20
) -> list[Record | CorruptRange]:
    return list(recover_records(pa.BufferReader(content), max_record_bytes))


def get_blocks_and_gap_reasons(content: bytes, **limits) -> list[bytes | str]:
    return [
        entry.reason if isinstance(entry, CorruptRange) else entry.block
        for entry in salvage_records(content, **limits)
    ]


@pytest.mark.parametrize("form", RECORDS_BY_COMPRESSION)
@given(
    victim=st.integers(0, 4),
    place=st.floats(0, 1),
    lost=st.integers(0, 400),
    noise=st.binary(max_size=30),
)
def test_corruption_is_isolated_to_one_record_and_entries_cover_all_bytes(
    form, victim, place, lost, noise
):
    records = list(RECORDS_BY_COMPRESSION[form])
    start = int(place * len(records[victim]))
    records[victim] = records[victim][:start] + noise + records[victim][start + lost :]
    entries = salvage_records(b"".join(records))
    assert [entry.block for entry in entries if isinstance(entry, Record)] in (
        BLOCKS,
        BLOCKS[:victim] + BLOCKS[victim + 1 :],
    )
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [*(entry.offset for entry in entries), sum(map(len, records))] == [
        0,
        *end_offsets,
    ]


@pytest.mark.parametrize(
    ("reason", "damaged"),
    {
        "no_version_line": bytes(20_000),
        "bad_header": UNCOMPRESSED_RECORDS[1].replace(b"Content-Length", b"Contents"),
        "wrong_length": UNCOMPRESSED_RECORDS[1].replace(b"Length: 107", b"Length: 207"),
        "wrong_digest": UNCOMPRESSED_RECORDS[1].replace(BLOCKS[1], BLOCKS[1][::-1]),
        "truncated": UNCOMPRESSED_RECORDS[2][:500],
        "bad_gzip": RECORDS_BY_COMPRESSION["gzip"][1][:-8] + bytes(8),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(reason, damaged):
    first, gap, last = salvage_records(
        UNCOMPRESSED_RECORDS[0] + damaged + RECORDS_BY_COMPRESSION["gzip"][4]
    )
    assert (first.block, gap, last.block) == (
        BLOCKS[0],
        (len(UNCOMPRESSED_RECORDS[0]), len(damaged), reason),
        BLOCKS[4],
    )


def test_handles_multi_record_gzip_members_and_oversized_records():
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0] + UNCOMPRESSED_RECORDS[1][:-9] + UNCOMPRESSED_RECORDS[3]
    )
    assert get_blocks_and_gap_reasons(member) == [BLOCKS[0], BLOCKS[3], "wrong_length"]
    gzip_bomb = gzip.compress(bytes(9 << 20))
    assert get_blocks_and_gap_reasons(
        UNCOMPRESSED_RECORDS[2] + gzip_bomb + UNCOMPRESSED_RECORDS[3],
        max_record_bytes=999,
    ) == ["too_large", BLOCKS[3]]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "compressed"])
@pytest.mark.parametrize(
    "following", [[], [4]], ids=["at the end", "before another member"]
)
def test_recovers_complete_records_from_truncated_gzip_member(level, following):
    blocks = [random.Random(seed).randbytes(60) for seed in range(1_000)]
    member = gzip.compress(
        b"".join(
            serialize_record({"WARC-Type": "resource"}, block) for block in blocks
        ),
        level,
    )[:-20]
    entries = salvage_records(
        member + b"".join(RECORDS_BY_COMPRESSION["gzip"][i] for i in following)
    )
    gap = entries.pop(999)
    assert [entry.block for entry in entries] == blocks[:999] + [
        BLOCKS[i] for i in following
    ]
    assert gap.offset + gap.length == len(member) and gap.length < 200


def test_drops_records_without_digest_from_corrupt_gzip_member():
    record_without_digest = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0] + record_without_digest + UNCOMPRESSED_RECORDS[3]
    )
    assert get_blocks_and_gap_reasons(member) == [BLOCKS[0], b"x", BLOCKS[3]]
    assert get_blocks_and_gap_reasons(member[:-8] + bytes(8)) == [
        BLOCKS[0],
        BLOCKS[3],
        "bad_gzip",
        "bad_gzip",
    ]


def test_streams_oversized_gzip_member_with_bounded_memory():
    member = gzip.compress(UNCOMPRESSED_RECORDS[2] * 3_000, 1)
    tracemalloc.start()
    n_valid = sum(
        entry.block == BLOCKS[2]
        for entry in recover_records(pa.BufferReader(member), 30_000)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_valid == 3_000 and peak_bytes < 10 << 20


def test_job_round_trips_page_with_very_long_url(spark, tmp_path):
    pages = [(1, "http://a.example/" + "x" * (5 << 20), "one"), (2, "u", "two")]
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = jobs.warc_round_trip(spark, tmp_path, tmp_path / "archives")
    assert to_sorted_tuples(result_df, "page_id", "payload_bytes") == [(1, 3), (2, 3)]
    assert spark.read.parquet(f"{tmp_path}/archives/gaps").isEmpty()


def test_round_trips_edge_case_pages(spark, many_tasks, tmp_path):
    long_html = "<p>é</p>" * 400_000
    pages = [
        (1, "http://a.example/é x\r\nInjected: 1", long_html),
        (2, None, None),
        (3, "", ""),
        (3, "", ""),
    ]
    pages += [
        (4, "http://a.example/WARC/1.0", long_html),
        (None, "u", long_html),
        (5, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = table(spark, pages, PAGE_SCHEMA, clashing="digest payload original_id")
    archives_df = write_warc(
        pages_df, tmp_path / "a b%20", min_revisit_bytes=1, archive_bytes=600
    )
    assert archives_df.count() > 2
    records_df = resolve_revisits(read_warc(spark, tmp_path / "a b%20"), "payload")
    assert to_sorted_tuples(
        records_df, "page_id", "url", "payload", "record_type", "refers_to"
    ) == [
        (
            1,
            "http://a.example/é%20x%0D%0AInjected:%201",
            long_html.encode(),
            "revisit",
            4,
        ),
        *[(page_id, "about:blank", b"", "response", None) for page_id in (2, 3, 3)],
        (4, "http://a.example/WARC/1%2E0", long_html.encode(), "response", None),
        (5, "u", pages[-1][2].encode(), "response", None),
        (None, "u", long_html.encode(), "revisit", 4),
    ]


def test_corrupt_archive_yields_intact_records_and_logs_gaps(spark, tmp_path):
    write_warc(
        table(
            spark, [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")], PAGE_SCHEMA
        ),
        tmp_path,
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 3
    ((offset, length),) = to_sorted_tuples(
        read_warc(spark, tmp_path).filter("page_id = 2"), "offset", "length"
    )
    content = bytearray(archive.read_bytes())
    content[offset + length // 2] ^= 0xFF
    archive.write_bytes(content)

    entries_df = read_warc(spark, tmp_path)
    assert to_sorted_tuples(get_quarantined_gaps(entries_df), "offset", "length") == [
        (offset, length)
    ]
    assert to_sorted_tuples(
        resolve_revisits(entries_df, "payload"), "page_id", "payload"
    ) == [(1, None), (3, b"other")]
    with pytest.raises(RuntimeError, match="3 records were written, but 2"):
        verify_archives(spark, tmp_path)
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/gaps"), "offset", "length"
    ) == [(offset, length)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), tmp_path).isEmpty()
    assert resolve_revisits(read_warc(spark, tmp_path)).isEmpty()


def test_job_round_trips_all_sample_pages(spark, sample_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_table(sample_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert to_sorted_tuples(jobs.warc_round_trip(spark, sample_dir)) == expected
