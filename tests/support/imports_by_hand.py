"""Reference implementations of the import jobs in plain Python."""

import re
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import Decimal

import pyarrow as pa

from tests.support.builders import arrow_schema
from tests.support.compare import ReferenceDatabase, read_table
from tests.support.votes_by_hand import day

WHITESPACE = " \t\r\n\f"
NAME_PATTERN = "[A-Za-z][A-Za-z0-9_]*"
TYPE_VALIDATORS = {
    "date": day,
    "boolean": re.compile("true|false").fullmatch,
    "count": re.compile("[0-9]{1,18}").fullmatch,
    "uri": re.compile(f"[A-Za-z][A-Za-z0-9+.-]*:[^{WHITESPACE}]+").fullmatch,
    "text": bool,
}


def get_direct_text(element) -> str:
    return (
        ""
        if element is None
        else (element.text or "") + "".join(child.tail or "" for child in element)
    )


def conforms(element, path_prefix: str, rules: dict) -> bool:
    namespace, _, name = element.tag.removeprefix("{").rpartition("}")
    rule = rules.get(path_prefix + name)
    text = get_direct_text(element)
    if not rule or rule["namespace"] != namespace:
        return False
    for path, child_rule in rules.items():
        if path.rpartition("/")[0] == rule["path"]:
            count = len(element.findall("{*}" + path.rpartition("/")[2]))
            if (
                not child_rule["mandatory"]
                <= count
                <= (child_rule["max_occurs"] or count)
            ):
                return False
    if rule["value_kind"] == "group":
        is_valid = True
    elif text.strip(WHITESPACE):
        has_valid_length = len(text) <= (rule["max_length"] or len(text))
        is_valid = (
            TYPE_VALIDATORS[rule["value_kind"]](text)
            and has_valid_length
            and text in (rule["codes"] or [text])
        )
    else:
        is_valid = not rule["mandatory"]
    return bool(is_valid) and all(
        conforms(child, f"{rule['path']}/", rules) for child in element
    )


def entry_row(kind: str, root, entry) -> dict:
    def get_value(path: str, convert=str):
        text = get_direct_text(entry.find("{*}" + path.replace("/", "/*/{*}")))
        return convert(text) if text.strip(WHITESPACE) else None

    def concat_values(name: str, subpath: str = ".") -> str:
        return "|".join(
            get_direct_text(item.find(subpath)) for item in entry.findall("{*}" + name)
        )

    return {
        "kind": kind,
        "topic": get_direct_text(root.find("{*}identifier")),
        "label": get_value("issueLabel") or "",
        "identifier": get_value("identifier"),
        "title": get_value("title"),
        "description": get_value("description"),
        "publication_status": get_value("publicationStatus"),
        "is_current_issue": get_value("isCurrentIssue", "true".__eq__),
        "issued": get_value("issued", day),
        "modified": get_value("modified", day),
        "resource_uri": get_value("resourceUri"),
        "license_uri": get_value("licenseUri"),
        "creator_name": get_value("creator/name"),
        "object_count": get_value("structureSummary/objectCount", int),
        "keywords": concat_values("keywords"),
        "theme_codes": concat_values("themes", "*/{*}localTheme"),
        "attribute_names": concat_values("attributes", "*/{*}name"),
        "download_urls": concat_values("distributions", "*/{*}downloadURL"),
    }


def import_catalogs(data_dir: str) -> list[dict]:
    rules = {
        rule["path"]: rule
        for rule in read_table(data_dir, "metadata_models")
        if rule["model"] == "EX_Catalog"
    }
    rows_by_portal = {}
    for file in sorted(
        read_table(data_dir, "catalog_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    ):
        try:
            root = ET.fromstring(file["file_text"] or "")
        except ET.ParseError:
            continue
        if not conforms(root, "", rules):
            continue
        rows = [entry_row("D", entry, entry) for entry in root.findall(".//{*}Dataset")]
        for series in root.findall(".//{*}DatasetSeries"):
            rows.append(entry_row("S", series, series))
            rows += [
                entry_row("I", series, issue) for issue in series.findall("{*}issues/*")
            ]
        keys = [row["identifier"] for row in rows] + [
            (row["kind"], row["topic"], row["label"]) for row in rows
        ]
        if len(set(keys)) == len(keys):
            source_ids = {"portal_id": file["portal_id"], "file_id": file["file_id"]}
            rows_by_portal[file["portal_id"]] = [source_ids | row for row in rows]
    return [row for rows in rows_by_portal.values() for row in rows]


def parse_model(text: str) -> dict:
    """Tokenize and parse an INTERLIS model. Raise ``ValueError`` if it does not match the supported grammar."""
    raw_tokens = re.findall(
        rf'(?s)"[^"]*"|/\*.*?\*/|!![^\r\n]*|{NAME_PATTERN}|-?[0-9]+(?:\.[0-9]+)?|\.\.|[^{WHITESPACE}]',
        text,
    )
    tokens = [token for token in raw_tokens if not token.startswith(("/*", "!!"))] + [
        "",
        "",
    ]

    def expect(*patterns: str) -> str:
        consumed = [tokens.pop(0) if len(tokens) > 2 else "" for _ in patterns]
        if not all(map(re.fullmatch, patterns, consumed)):
            raise ValueError(consumed)
        return consumed[-1]

    def accept(token: str) -> bool:
        return tokens[0] == token and bool(tokens.pop(0))

    model = expect("INTERLIS", r"2\.4", ";", "MODEL", NAME_PATTERN)
    topic = expect(
        r"\(",
        NAME_PATTERN,
        r"\)",
        "AT",
        '"[^"]*"',
        "VERSION",
        '"[^"]*"',
        "=",
        "TOPIC",
        NAME_PATTERN,
    )
    if expect("=") and accept("OID"):
        expect("AS", "INTERLIS", r"\.", "ANYOID", ";")
    class_name = expect("CLASS", NAME_PATTERN)
    rules = []
    unique_keys = []
    expect("=")
    while not rules or tokens[1] == ":":
        rule = {
            "name": expect(NAME_PATTERN),
            "mandatory": expect(":") and accept("MANDATORY"),
        }
        rule |= dict.fromkeys(["min_value", "max_value", "max_length"])
        if accept("TEXT"):
            rule |= {
                "value_kind": "text",
                "max_length": int(expect("[0-9]{1,9}")) if accept("*") else None,
            }
        elif accept("INTERLIS"):
            rule |= {"value_kind": expect(r"\.", "XMLDate") and "date"}
        else:
            bound_pattern = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
            min_value = Decimal(expect(bound_pattern))
            max_value = Decimal(expect(r"\.\.", bound_pattern))
            rule |= {
                "value_kind": "number",
                "min_value": min_value,
                "max_value": max_value,
            }
        rules.append(expect(";") and rule)
    if expect("END", class_name, ";") and accept("CONSTRAINTS"):
        expect("OF", model, r"\.", topic, r"\.", class_name, "=")
        while accept("UNIQUE"):
            unique_keys.append(
                [
                    (
                        expect(NAME_PATTERN, ":", NAME_PATTERN)
                        if tokens[1] == ":"
                        else expect(NAME_PATTERN)
                    )
                ]
            )
            while expect("[,;]") == ",":
                unique_keys[-1].append(expect(NAME_PATTERN))
        expect("END", ";")
    expect("END", topic, ";", "END", model, r"\.", "")
    return {"model": model, "field_rules": rules, "unique_keys": unique_keys}


def validate_models(data_dir: str) -> dict[str, tuple[str, dict | None]]:
    results, valid_models = {}, {}
    for path, text in (file.values() for file in read_table(data_dir, "model_files")):
        if not path.lower().endswith(".ili"):
            continue
        try:
            model = parse_model(text or "")
        except ValueError:
            results[path] = "unreadable", None
            continue
        valid_fields = {
            rule["name"]
            for rule in model["field_rules"]
            if (rule["min_value"] or 0) <= (rule["max_value"] or 0)
        }
        if len(valid_fields) == len(model["field_rules"]) and all(
            valid_fields >= set(key) for key in model["unique_keys"]
        ):
            valid_models[path] = model
        else:
            results[path] = "invalid", None
    name_counts = Counter(model["model"] for model in valid_models.values())
    existing_names = {model["model"] for model in read_table(data_dir, "value_models")}
    for path, model in valid_models.items():
        status = "replaced" if model["model"] in existing_names else "added"
        results[path] = (
            ("conflict", None) if name_counts[model["model"]] > 1 else (status, model)
        )
    return results


def import_models(data_dir: str) -> list[dict]:
    null_field = dict.fromkeys(
        "model name value_kind mandatory min_value max_value max_length unique_keys".split()
    )
    rows = []
    for path, (status, model) in validate_models(data_dir).items():
        model_metadata = model and {
            "model": model["model"],
            "unique_keys": "|".join(map(",".join, model["unique_keys"])),
        }
        fields = (
            enumerate((rule | model_metadata for rule in model["field_rules"]), 1)
            if model
            else [(0, null_field)]
        )
        rows += [
            {"file_path": path, "position": position, "status": status} | field
            for position, field in fields
        ]
    return rows


def revalidate_deliveries(data_dir: str) -> list[dict]:
    database = ReferenceDatabase(data_dir)
    row_counts = {
        row["delivery_id"]: row["row_count"]
        for row in database.result("convert_csv_deliveries").to_pylist()
    }
    models = {
        row["delivery_id"]: row["model"]
        for row in database.result("resolve_delivery_contracts").to_pylist()
    }
    requests = database.result("requests").sort_by(
        [("submitted_at", "ascending"), ("delivery_id", "ascending")]
    )
    converted_requests = (
        row for row in requests.to_pylist() if row["delivery_id"] in row_counts
    )
    latest_delivery_ids = {
        (row["kind"], row["topic"], row["label"]): row["delivery_id"]
        for row in converted_requests
    }

    updated_models = {
        model["model"]: model
        for _, model in validate_models(data_dir).values()
        if model
    }
    database.replace(
        "value_models",
        pa.Table.from_pylist(
            list(updated_models.values()), arrow_schema("value_models")
        ),
    )
    invalid_cells = [
        (row["delivery_id"], row["record_no"])
        for row in database.result("check_value_domains").to_pylist()
    ]
    records_by_key = {}
    for row in database.result("key_values").to_pylist():
        records_by_key.setdefault(
            (row["delivery_id"], row["key_no"], str(row["key_value"])), []
        ).append(row["record_no"])
    duplicate_keys = {
        key: records for key, records in records_by_key.items() if len(records) > 1
    }
    invalid_records = {
        *invalid_cells,
        *(
            (key[0], record)
            for key, records in duplicate_keys.items()
            for record in records
        ),
    }
    metrics = {
        "bad_cells": invalid_cells,
        "repeated_keys": duplicate_keys,
        "bad_records": invalid_records,
    }
    metrics = {name: Counter(key[0] for key in keys) for name, keys in metrics.items()}
    return [
        dict(zip(["kind", "topic", "label"], entry_key))
        | {
            "delivery_id": delivery_id,
            "model": models[delivery_id],
            "record_count": row_counts[delivery_id],
        }
        | {name: counts[delivery_id] for name, counts in metrics.items()}
        | {"still_valid": not metrics["bad_records"][delivery_id]}
        for entry_key, delivery_id in latest_delivery_ids.items()
        if models[delivery_id] in updated_models
    ]
