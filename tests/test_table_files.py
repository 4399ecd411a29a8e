"""Tests for converting synthetic deliveries to CSV, Parquet and XLSX files."""

import re
import xml.etree.ElementTree as ET
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gazette.operators import skew
from gazette.plans import intake
from gazette.sinks.versions import latest_version, read_latest
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support.compare import ReferenceDatabase, assert_same_rows, to_sorted_tuples

COLUMN_TYPES = {
    "code": "TEXT",
    "n": "integer",
    "x": "Real",
    "ok": "BOOLEAN",
    "day": "DATE",
    "at (local)": "DATETIME",
}
LINES = [
    chr(0xFEFF) + ";".join(COLUMN_TYPES),
    "007; +012 ;.5;Yes;2024-02-29;2026-03-29T06:00:00",
    '" a;""b""\r\n<\x0b";;;n;1899-12-31;',
    '"";-3;1e2;;;',
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    attributes = [
        build.attribute(name, data_type) for name, data_type in COLUMN_TYPES.items()
    ]
    return build.write_tables(
        tmp_path_factory.mktemp("tables"),
        datasheets=[
            build.sheet(topic, attributes=attributes)
            for topic in ("a.full", "a.bad", "a.empty")
        ],
        deliveries=[
            build.delivery(1, "a.full"),
            build.delivery(2, "a.bad"),
            build.delivery(3, "a.empty"),
        ],
        csv_records=[
            *reversed(build.records(1, *LINES)),
            *build.records(2, LINES[0], "x;1.5;;;;"),
            *build.records(3, LINES[0]),
        ],
    )


def read_cells(path) -> list[list[tuple]]:
    with zipfile.ZipFile(path) as archive:
        parts = {name: ET.fromstring(archive.read(name)) for name in archive.namelist()}
    assert [
        sheet.get("name") for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet")
    ] == ["Daten"]
    rows = parts["xl/worksheets/sheet1.xml"].findall(".//{*}row")
    return [
        [(cell.get("t") or cell.get("s"), "".join(cell.itertext())) for cell in row]
        for row in rows
    ]


def convert(spark, data, output_dir) -> Path:
    intake.convert_csv_deliveries(spark, data, output_dir)
    return Path(latest_version(spark, output_dir))


def test_conversion_writes_typed_tables_and_can_be_rerun(spark, data, tmp_path):
    _, version_dir = (convert(spark, data, tmp_path) for _ in range(2))
    written_paths = sorted(
        str(path.relative_to(version_dir / "tables"))
        for path in (version_dir / "tables").glob("*/*")
    )
    assert written_paths == [
        "1/data.csv",
        "1/data.parquet",
        "3/data.csv",
        "3/data.parquet",
    ]
    assert (version_dir / "tables/1/data.csv").read_bytes() == "".join(
        f"{line}\n" for line in LINES
    ).encode()
    typed_df = spark.read.parquet(str(version_dir / "tables/1/data.parquet"))
    assert typed_df.dtypes == list(
        zip(
            COLUMN_TYPES,
            ["string", "bigint", "double", "boolean", "date", "timestamp_ntz"],
        )
    )
    assert [tuple(row.values()) for row in typed_df.toArrow().to_pylist()] == [
        ("007", 12, 0.5, True, date(2024, 2, 29), datetime(2026, 3, 29, 6)),
        (' a;"b"\r\n<\x0b', None, None, False, date(1899, 12, 31), None),
        (None, -3, 100.0, None, None, None),
    ]
    assert pq.read_table(version_dir / "tables/3/data.parquet").shape == (0, 6)
    assert to_sorted_tuples(spark.read.parquet(f"{version_dir}/violations")) == [
        (2, "records", "wrong_type", 1, "n", "1.5")
    ]


def test_latest_version_excludes_newly_rejected_delivery(spark, data, tmp_path):
    convert(spark, data, tmp_path)
    records_df = Tables(spark, data).csv_records.replace(LINES[3], "too;short")
    version_dir = convert(spark, Tables(spark, data, csv_records=records_df), tmp_path)
    assert [path.name for path in version_dir.glob("tables/*")] == ["3"]


def test_written_values_match_reference_typed_cells(spark, awkward_dir, tmp_path):
    version_dir = convert(spark, awkward_dir, tmp_path)
    tables = {
        int(path.parent.name): pq.read_table(path)
        for path in version_dir.glob("tables/*/data.parquet")
    }
    typed_cells = ReferenceDatabase(awkward_dir).result("type_delivered_values")
    expected = {delivery_id: [] for delivery_id in tables}
    for cell in typed_cells.sort_by(
        [("record_no", "ascending"), ("position", "ascending")]
    ).to_pylist():
        values = [
            value
            for name, value in cell.items()
            if name.endswith("_value") and value is not None
        ]
        expected.get(cell["delivery_id"], []).append(values[0] if values else None)
    assert {
        delivery_id: [v for row in table.to_pylist() for v in row.values()]
        for delivery_id, table in tables.items()
    } == expected


def test_workbook_contains_typed_cells_in_record_order(spark, data, tmp_path):
    intake.export_workbooks(spark, data, tmp_path)
    empty = (None, "")
    assert read_cells(tmp_path / "1/data.xlsx") == [
        [("inlineStr", name) for name in COLUMN_TYPES],
        [
            ("inlineStr", "007"),
            (None, "12"),
            (None, "0.5"),
            ("b", "1"),
            ("1", "45351"),
            ("2", "46110.25"),
        ],
        [
            ("inlineStr", ' a;"b"\r\n<_x000B_'),
            empty,
            empty,
            ("b", "0"),
            ("d", "1899-12-31"),
            empty,
        ],
        [empty, (None, "-3"), (None, "100"), empty, empty, empty],
    ]


def test_table_exceeding_workbook_row_limit_is_reported_not_truncated(
    spark, data, tmp_path
):
    report_df = intake.export_workbooks(spark, data, tmp_path, max_rows=3)
    assert to_sorted_tuples(
        report_df, "delivery_id", "status", "sheet_rows", "number_cells"
    ) == [
        (1, "too_large", 4, 4),
        (3, "written", 1, 0),
    ]
    assert [path.parent.name for path in tmp_path.glob("*/*.xlsx")] == ["3"]
    assert to_sorted_tuples(read_latest(spark, f"{tmp_path}/beyond_limits")) == [
        (1, "too_many_rows")
    ]


def test_text_exceeding_cell_length_limit_is_reported(spark, data, tmp_path):
    records_df = Tables(spark, data).csv_records.replace(
        LINES[3], "x" * 32_768 + ";;;;;"
    )
    intake.export_workbooks(
        spark, Tables(spark, data, csv_records=records_df), tmp_path
    )
    assert to_sorted_tuples(read_latest(spark, f"{tmp_path}/beyond_limits")) == [
        (1, "text_too_long")
    ]


def test_version_with_record_count_mismatch_is_not_committed(
    spark, data, tmp_path, monkeypatch
):
    committed_dir = convert(spark, data, tmp_path)
    original_write = intake.write_deliveries
    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    monkeypatch.setattr(
        intake,
        "write_deliveries",
        lambda *args, **kwargs: original_write(*args, **kwargs).filter("block != 2"),
    )
    with pytest.raises(Exception, match="delivery 1 does not hold all its records"):
        convert(spark, data, tmp_path)
    assert Path(latest_version(spark, tmp_path)) == committed_dir


@pytest.mark.parametrize(
    "job", [intake.convert_csv_deliveries, intake.export_workbooks]
)
def test_records_are_parsed_once_for_validation_and_once_for_writing(
    spark, data, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job(spark, data)
    assert (
        sum(
            len(re.findall(r"Filter .*NOT \(record_no#\d+L = 0\)", plan))
            for plan in plans
        )
        == 2
    )


def test_union_of_valid_and_quarantined_records_equals_input_data_records(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        intake.quarantine_bad_records(spark, awkward_dir, tmp_path)
    valid_df, quarantined_df = (
        read_latest(spark, f"{tmp_path}/{name}")
        for name in ("good_records", "quarantine")
    )
    data_records_sql = """SELECT r.* FROM csv_records r JOIN deliveries USING (delivery_id)
        WHERE record_no > 0 AND data_file IS NOT NULL"""
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reason")),
        ReferenceDatabase(awkward_dir).sql(data_records_sql),
    )
