"""Tests for column expressions, using synthetic edge cases."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from gazette.functions import csv_fields, json_fields, text, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, spark_conf, request):
    spark_conf({"spark.sql.ansi.enabled": request.param})

    def assert_results(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame([(case,) for case in cases], "given string")
        results = (
            input_df.select(column_fn(F.col("given")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_is_blank_matches_only_plain_whitespace(check):
    check(
        text.is_blank,
        {
            None: True,
            "": True,
            " \t\r\n\f": True,
            "\xa0": False,
            "\x0b": False,
            " a ": False,
        },
    )


def test_records_are_split_and_unquoted(check):
    cases = {
        "": [""],
        "a;;": ["a", "", ""],
        '"a;""b""\nc";\\': ['a;"b"\nc', "\\"],
        '"";""""': ["", '"'],
    }
    check(
        csv_fields.split_record,
        cases | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a""']),
    )


def test_very_long_quoted_records_do_not_overflow_the_stack(check):
    long_field = '"' + 'x""' * 100_000 + '"'
    many_fields = ";".join(['"a"'] * 50_000)
    check(
        lambda col: F.size(csv_fields.split_record(col)),
        {long_field: 1, many_fields: 50_000},
    )


def test_canonical_record_normalizes_quoting(check):
    check(
        csv_fields.canonical_record,
        {'"a";""': "a;", '"a;b"': '"a;b"', '"a\nb"': "a\nb", '"a': '"a', "a;b": "a;b"},
    )


@pytest.mark.parametrize(
    ("spark_type", "good", "bad"),
    [
        (
            "bigint",
            {" +012 ": 12, "-9223372036854775808": -(2**63)},
            ["6.5", "1e3", " ", "1\n", "9223372036854775808"],
        ),
        (
            "double",
            {".5": 0.5, "5.": 5.0, "-1E2": -100.0},
            ["NaN", "Infinity", "1e999", "9" * 400, "1,5", "1d", "."],
        ),
        ("boolean", {"YES": True, " t": True, "0": False}, ["on", "2", "\ty"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2024-03", "2024-3-01", "2024-03-01T"],
        ),
        (
            "timestamp_ntz",
            {"2026-03-08 02:30:00.25": datetime(2026, 3, 8, 2, 30, 0, 250000)},
            [
                "2026-03-08",
                "2026-03-08T24:00:00",
                "2026-03-08T10:00:00Z",
                "2026-03-08T10:00:00.1234567",
            ],
        ),
    ],
)
def test_type_conversion_is_strict(check, spark_type, good, bad):
    check(lambda col: values.convert(col, spark_type), good | dict.fromkeys(bad))


def test_to_instant_requires_utc_offset(check):
    valid_cases = {
        "2026-06-14T13:15:00-18:00": datetime(2026, 6, 15, 7, 15, tzinfo=timezone.utc)
    }
    check(
        values.to_instant,
        valid_cases | dict.fromkeys(["2026-06-14T13:15:00", "2026-06-14T13:15:00.5Z"]),
    )


def test_portal_date_respects_daylight_saving_time(check):
    cases = {
        "2026-01-01T22:59:59Z": date(2026, 1, 1),
        "2026-07-01T22:00:00Z": date(2026, 7, 2),
    }
    check(
        lambda col: values.to_portal_date(values.to_instant(col)),
        cases | {"2100-01-01T23:00:00Z": date(2100, 1, 2)},
    )


def test_parse_object_requires_single_complete_json_object(check):
    invalid_inputs = [
        '{"a": "x"} y',
        '{"a": "x"}]',
        '{"a": "x"}, "y"]',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": 1}',
        "",
        None,
    ]
    cases = {
        ' {"a": "x"}\n': "x",
        '{"a": "null"}': "null",
        '{"b": 1, "b": 2, "a": "w", "a": "x"}': "x",
    }
    cases |= dict.fromkeys([*invalid_inputs, '{"A": "x"}'])
    check(
        lambda col: json_fields.string_value(json_fields.parse_object(col, ["a"])["a"]),
        cases,
    )
