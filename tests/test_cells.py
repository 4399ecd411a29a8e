"""Test range and unique key checks on records that expose floating-point rounding or naive key concatenation."""

from decimal import Decimal

import pytest

from gazette.plans.intake import load_delivered_files
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support.compare import to_sorted_tuples

RECORDS = [
    '0.10;"a"";""b";c;7',
    '100.000000000000000001;a;"b"";""c";007',
    "0.0999999999999999999;a|b;c; +7 ",
    "1e2;a;b|c;",
    "1e300;a;;",
    "100;a;;-7",
]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    types = {"share": "DECIMAL", "left": "TEXT", "right": "TEXT", "id": "INTEGER"}
    bounds = {
        "name": "share",
        "value_kind": "number",
        "min_value": Decimal("0.10"),
        "max_value": Decimal("100"),
    }
    data_dir = build.write_tables(
        tmp_path_factory.mktemp("cells"),
        datasheets=[
            build.sheet(
                "x.a",
                model="m",
                attributes=[build.attribute(*column) for column in types.items()],
            )
        ],
        value_models=[
            {
                "model": "m",
                "field_rules": [bounds],
                "unique_keys": [["left", "right"], ["absent"], ["id"]],
            }
        ],
        deliveries=[build.delivery(1, "x.a")],
        csv_records=build.records(1, ";".join(types), *RECORDS),
    )
    return load_delivered_files(Tables(spark, data_dir), with_models=True)


def test_bounds_are_inclusive_and_exact_beyond_double_precision(files):
    assert to_sorted_tuples(files.record_faults(), "record_no", "rule") == [
        (2, "above_max"),
        (3, "below_min"),
        (5, "above_max"),
    ]


def test_integer_keys_compare_numerically_and_text_keys_by_column(files):
    duplicates_df = files.repeated_keys(with_text=True)
    assert to_sorted_tuples(
        duplicates_df, "key_no", "first_record_no", "last_record_no", "key_text"
    ) == [(3, 1, 3, "7")]
