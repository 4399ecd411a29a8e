"""Tests for converting synthetic vote result files, including deliberately invalid ones."""

import csv
from datetime import date

import pyarrow.parquet as pq

from gazette.operators import skew
from gazette.plans import votes
from gazette.schemas import VOTE_RESULT
from gazette.sinks.versions import read_latest
from gazette.sinks.vote_csv import write_vote_files
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support.compare import assert_same_rows, to_rows, to_sorted_tuples
from tests.support.vote_xml import (
    INVALID_FILE_CASES,
    GOOD,
    PUBLISHED_VOTES,
    TITLE,
    document,
    vote_file,
)

DAY = date(2026, 6, 14)
FILE_BASE_NAME = "abstimmungsresultate_2026-06-14"


def read_csv(path) -> list[dict]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file, delimiter=";"))


def convert(spark, tmp_path, input_name, *files):
    return votes.convert_vote_files(
        spark,
        build.write_tables(tmp_path / input_name, vote_files=list(files)),
        tmp_path / "out",
    )


def test_converts_file_to_sorted_csv_excluding_municipal_votes(spark, tmp_path):
    convert(spark, tmp_path, "in", vote_file(1, GOOD))
    path = tmp_path / f"out/results/1/{FILE_BASE_NAME}.csv"
    assert path.read_bytes().startswith(";".join(VOTE_RESULT).encode() + b"\n")
    rows = read_csv(path)
    expected_keys = [
        (vote_id, bfs_number)
        for vote_id in ("010", "011", "012")
        for bfs_number in ("1000", "999")
    ] + [("K1", "0042")]
    assert [
        (row["geschaeft_id"], row["gemeinde_bfs_nr"]) for row in rows
    ] == expected_keys
    assert list(rows[0].values()) == [
        *[
            "2026-06-14",
            "010",
            "",
            "010",
            "0700",
            "bund",
            "01",
            TITLE,
            "",
            "vorlage",
            "1000",
            "Town 1000",
        ],
        *[
            "80",
            "73",
            "",
            "38",
            "42",
            "8",
            "42",
            "true",
            "2026-06-14T12:15:00+01:00",
            "2026-06-15T00:20:00+01:00",
        ],
        *["62.5", "50", "2", "3", "45", "30", "15", "", "", ""],
    ]
    assert (rows[4]["geschaeftsgruppe_id"], list(rows[4].values())[-5:]) == (
        "010",
        ["", "", "20", "21", "4"],
    )
    assert to_sorted_tuples(read_latest(spark, f"{tmp_path}/out/warnings")) == [
        (1, "m-1", "0700", 1)
    ]


def test_invalid_files_are_reported_and_leave_output_unchanged(spark, tmp_path):
    existing_path = tmp_path / f"out/results/1/{FILE_BASE_NAME}.csv"
    existing_path.parent.mkdir(parents=True)
    existing_path.write_text("published earlier")
    results = convert(
        spark,
        tmp_path,
        "in",
        *(
            vote_file(file_id, text)
            for file_id, (text, _, _) in enumerate(INVALID_FILE_CASES.values())
        ),
    )
    violations = set(
        to_sorted_tuples(
            read_latest(spark, f"{tmp_path}/out/violations"), "file_id", "stage", "rule"
        )
    )
    assert [
        name
        for file_id, (name, (_, *expected_violation)) in enumerate(
            INVALID_FILE_CASES.items()
        )
        if (file_id, *expected_violation) not in violations
    ] == []
    assert results.isEmpty()
    assert existing_path.read_text() == "published earlier"


def test_rerun_overwrites_only_affected_vote_date(spark, tmp_path):
    convert(
        spark,
        tmp_path,
        "first",
        vote_file(1, GOOD),
        vote_file(2, GOOD.replace("2026-06-14", "2026-09-27")),
    )
    convert(spark, tmp_path, "second", vote_file(3, document(PUBLISHED_VOTES[0])))
    assert [
        len(read_csv(path)) for path in sorted((tmp_path / "out/results/1").iterdir())
    ] == [2, 7]


def test_rejected_files_are_quarantined_with_their_text(spark, tmp_path):
    invalid_xml = INVALID_FILE_CASES["ballots do not add up"][0]
    data_dir = build.write_tables(
        tmp_path / "in",
        vote_files=[vote_file(1, GOOD), vote_file(2, invalid_xml, hour=12)],
    )
    assert to_sorted_tuples(
        votes.vote_file_verdicts(spark, data_dir, tmp_path), "file_id", "verdict"
    ) == [
        (1, "current"),
        (2, "balance"),
    ]
    assert to_sorted_tuples(
        read_latest(spark, f"{tmp_path}/quarantine"), "file_text", "violations.rule"
    ) == [(invalid_xml, ["ballots"])]


def test_archive_upsert_is_idempotent(spark, tmp_path):
    existing_rows = [
        build.vote_archive_row(1, DAY, "gone", "1"),
        build.vote_archive_row(2, DAY, "stays", "1"),
    ] * 2
    data_dir = build.write_tables(
        tmp_path / "in", vote_files=[vote_file(1, GOOD)], vote_archive=existing_rows
    )
    versions = []
    for _ in range(2):
        votes.upsert_vote_archive(spark, data_dir, tmp_path)
        versions.append(read_latest(spark, f"{tmp_path}/vote_archive"))
    assert_same_rows(*versions)
    assert versions[1].dtypes == Tables(spark, data_dir).vote_archive.dtypes
    assert to_sorted_tuples(versions[1].groupBy("sender_id").count()) == [
        (1, 7),
        (2, 1),
    ]


def test_incremental_upsert_rewrites_only_affected_date_partitions(spark, tmp_path):
    existing_rows = [
        build.vote_archive_row(1, date(2020, 1, 1), "untouched", "1"),
        build.vote_archive_row(2, DAY, "stays", "1"),
    ]
    files_by_version = []
    for run_name, incoming_files in {
        "first": [],
        "second": [vote_file(1, GOOD)],
    }.items():
        data_dir = build.write_tables(
            tmp_path / run_name, vote_files=incoming_files, vote_archive=existing_rows
        )
        actions = votes.upsert_vote_archive(spark, data_dir, tmp_path)
        files_by_version.append(
            set(read_latest(spark, f"{tmp_path}/vote_archive").inputFiles())
        )
    assert to_sorted_tuples(actions, "sender_id", "action", "result_rows") == [
        (1, "added", 7),
        (1, "kept", 1),
        (2, "kept", 1),
    ]
    assert [
        "2020-01-01" in file for file in files_by_version[0] & files_by_version[1]
    ] == [True]


def test_publishes_only_vote_days_that_satisfy_dataset_constraints(spark, tmp_path):
    files = [
        vote_file(1, GOOD),
        vote_file(2, GOOD.replace("Total>80", "Total>1000000", 1), sender_id=2),
    ]
    votes.publish_vote_dataset(
        spark, build.write_tables(tmp_path / "in", vote_files=files), tmp_path
    )
    assert [path.name for path in (tmp_path / "dataset").iterdir()] == ["1"]
    table = pq.read_table(tmp_path / f"dataset/1/{FILE_BASE_NAME}.parquet")
    assert table.shape == (7, 29)
    assert table.column_names == list(
        read_csv(tmp_path / f"dataset/1/{FILE_BASE_NAME}.csv")[0]
    )
    assert to_sorted_tuples(
        read_latest(spark, f"{tmp_path}/violations"), "sender_id", "out_of_range"
    ) == [(2, ["stimmberechtigte"])]


def test_exported_files_match_returned_records(spark, awkward_dir, tmp_path):
    expected = {}
    for sender_id, file_name, _, text in to_sorted_tuples(
        votes.export_vote_csv(spark, awkward_dir, tmp_path)
    ):
        path = tmp_path / str(sender_id) / file_name
        expected[path] = expected.get(path, b"") + f"{text}\n".encode()
    assert {path: path.read_bytes() for path in tmp_path.glob("*/*")} == expected


def test_skewed_vote_day_is_written_in_chunks_to_single_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 5)
    rows = [
        build.vote_archive_row(1, DAY, "a", str(bfs_number)) for bfs_number in range(12)
    ] + [build.vote_archive_row(2, DAY, "a", "1")]
    archive = Tables(
        spark, build.write_tables(tmp_path / "in", vote_archive=rows)
    ).vote_archive
    write_vote_files(archive, tmp_path / "out", formats=["csv", "parquet"])
    for output in (
        read_csv(tmp_path / f"out/1/{FILE_BASE_NAME}.csv"),
        pq.read_table(tmp_path / f"out/1/{FILE_BASE_NAME}.parquet"),
    ):
        assert [row["gemeinde_bfs_nr"] for row in to_rows(output)] == sorted(
            map(str, range(12))
        )
    assert len(read_csv(tmp_path / f"out/2/{FILE_BASE_NAME}.csv")) == 1
