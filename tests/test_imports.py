"""Tests for the reports and stored output of the import jobs, using synthetic external files."""

from gazette import schemas
from gazette.plans import exports, imports
from gazette.sinks.versions import read_latest
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support import outside_files
from tests.support.compare import to_sorted_tuples
from tests.support.outside_files import CATALOG, CATALOG_FAULTS, catalog_file


def test_reports_each_invalid_catalog_with_reason(spark, awkward_dir, tmp_path):
    imports.import_catalog_files(spark, awkward_dir, tmp_path)
    expected = [
        *((file_id, rule) for file_id, (rule, *_) in enumerate(CATALOG_FAULTS)),
        (104, "unreadable"),
    ]
    assert (
        to_sorted_tuples(read_latest(spark, f"{tmp_path}/unusable"), "file_id", "rule")
        == expected
    )


def test_incremental_import_replaces_only_successfully_loaded_catalogs(spark, tmp_path):
    batches = {
        "first": [
            catalog_file(portal_id, portal_id, CATALOG) for portal_id in (1, 2, 3)
        ],
        "second": [
            catalog_file(4, 1, CATALOG),
            catalog_file(5, 2, "<"),
            catalog_file(6, 3, outside_files.catalog("")),
        ],
    }
    for name, files in batches.items():
        data_dir = build.write_tables(
            tmp_path / name,
            catalog_files=files,
            metadata_models=outside_files.metadata_models(),
        )
        imports.import_catalog_files(spark, data_dir, tmp_path)
    stored_df = read_latest(spark, f"{tmp_path}/catalogs")
    assert to_sorted_tuples(stored_df.groupBy("portal_id", "file_id").count()) == [
        (1, 4, 4),
        (2, 2, 4),
    ]

    entries_df = stored_df.filter("portal_id = 1").drop("portal_id", "file_id")
    assert entries_df.dtypes == Tables(spark, data_dir).catalog_entries.dtypes
    round_trip_df = exports.exchange_catalog_xml(
        spark, Tables(spark, data_dir, catalog_entries=entries_df)
    )
    assert to_sorted_tuples(round_trip_df, *schemas.RESOURCE_KEY, "title")[:2] == [
        ("D", "d", "", " <a>bc "),
        ("I", "s", "1", "One"),
    ]


def test_model_import_upserts_only_valid_models(spark, awkward_dir, tmp_path):
    statuses = to_sorted_tuples(
        imports.import_value_models(spark, awkward_dir, tmp_path), "file_path", "status"
    )
    assert [path for path, status in statuses if not path.startswith(status)] == []
    rule_counts_df = read_latest(spark, f"{tmp_path}/value_models").selectExpr(
        "model", "array_size(field_rules)"
    )
    assert to_sorted_tuples(rule_counts_df) == [
        ("New0", 4),
        ("New1", 4),
        ("New2", 4),
        ("bare", 4),
        ("keys", None),
        ("limits", 7),
    ]
    reasons = {
        reason
        for (reason,) in to_sorted_tuples(
            read_latest(spark, f"{tmp_path}/refused"), "reason"
        )
    }
    assert reasons == {
        "not_in_grammar",
        "repeated_field",
        "reversed_range",
        "unknown_key_field",
        "defined_twice",
    }


def test_imports_model_with_thousands_of_fields(spark, tmp_path):
    model_text = outside_files.MODEL.replace(
        "x: TEXT;", "".join(f"x{i}: TEXT;" for i in range(5_000))
    )
    data_dir = build.write_tables(
        tmp_path, model_files=[{"file_path": "wide.ili", "file_text": model_text}]
    )
    assert imports.import_value_models(spark, data_dir).count() == 5_003


def test_revalidation_writes_violations_for_current_data(spark, tmp_path):
    columns = [build.attribute("integer", "INTEGER"), build.attribute("text")]
    sheet = build.sheet("x.a", model="bare", attributes=columns)
    data_dir = build.write_tables(
        tmp_path / "in",
        datasheets=[sheet],
        deliveries=[build.delivery(1, "x.a"), build.delivery(2, "x.a")],
        csv_records=[
            *build.records(1, "integer;text", "1;a", "10;a", "2;b"),
            *build.records(2, "other"),
        ],
        value_models=[{"model": "bare"}],
        model_files=[{"file_path": "a.ili", "file_text": outside_files.MODEL}],
    )
    report_df = imports.revalidate_delivered_data(spark, data_dir, tmp_path)
    assert to_sorted_tuples(report_df) == [
        ("D", "x.a", "", 1, "bare", 3, 1, 1, 2, False)
    ]
    violations = to_sorted_tuples(
        read_latest(spark, f"{tmp_path}/violations"), "topic", "record_no", "rule"
    )
    assert violations == [
        ("x.a", 1, "repeated_key"),
        ("x.a", 2, "above_max"),
        ("x.a", 2, "repeated_key"),
    ]
