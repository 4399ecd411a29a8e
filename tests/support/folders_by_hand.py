"""Reference implementation for validating the editors' topic folders, in plain Python and SQL."""

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa

from tests.support.builders import arrow_schema
from tests.support.compare import ReferenceDatabase, read_table
from tests.support.imports_by_hand import (
    WHITESPACE,
    TYPE_VALIDATORS,
    validate_models,
    get_direct_text,
)
from tests.support.metadata_by_hand import (
    described,
    scan_folders,
    is_sheet_file,
    find_dataset_roots,
)


def parse_topic_folder(path: str) -> tuple[str, str] | None:
    match = re.fullmatch(r"([^/]+)/([A-Za-z0-9][A-Za-z0-9_.-]*)/[^/]+", path)
    return match.groups() if match and "." in match[2] else None


def find_violations(
    element, path_prefix: str, rules: dict, occurrence: int = 1
) -> Iterator[str]:
    namespace, _, name = element.tag.removeprefix("{").rpartition("}")
    rule = rules.get(path_prefix + name)
    text = get_direct_text(element)
    tag_counts = Counter()
    for child in element:
        tag_counts[child.tag] += 1
        yield from find_violations(
            child, f"{path_prefix}{name}/", rules, tag_counts[child.tag]
        )
    if not rule or rule["namespace"] != namespace:
        yield "unexpected_element"
        return
    for parent_path, _, child_name in (
        path.rpartition("/")
        for path, other_rule in rules.items()
        if other_rule["mandatory"]
    ):
        if parent_path == rule["path"] and element.find("{*}" + child_name) is None:
            yield "missing_element"
    if occurrence > (rule["max_occurs"] or occurrence):
        yield "repeated_element"
    elif rule["value_kind"] == "group":
        return
    elif not text.strip(WHITESPACE):
        yield from ["blank_value"] * rule["mandatory"]
    elif not TYPE_VALIDATORS[rule["value_kind"]](text):
        yield "invalid_value"
    elif len(text) > (rule["max_length"] or len(text)):
        yield "too_long"
    elif text not in (rule["codes"] or [text]):
        yield "unknown_code"


def parse_declared_metadata(element) -> dict:
    attributes = [
        {
            "name": attribute.findtext("name") or None,
            "data_type": attribute.findtext("dataType") or None,
            "mandatory": attribute.findtext("mandatory") in ("true", "1"),
        }
        for attribute in element.findall("attributes/DatasetAttribute")
    ]
    issues = [
        parse_declared_metadata(issue)
        for issue in element.findall("issues/DatasetIssue")
    ]
    return described(element) | {
        "model": element.findtext("model"),
        "attributes": attributes,
        "issues": issues,
    }


def validate_folders(data_dir: str) -> Iterator[dict]:
    rules = {
        row["path"]: row
        for row in read_table(data_dir, "metadata_models")
        if row["model"] == "EX_Datasheet"
    }
    sheet_files = filter(is_sheet_file, read_table(data_dir, "sheet_files"))
    xml_by_folder = {
        parse_topic_folder(file["file_path"]): file["file_text"] for file in sheet_files
    }
    series_flags = {
        sheet["identifier"]: sheet["is_series"]
        for sheet in read_table(data_dir, "datasheets")
    }
    inventory = {
        parse_topic_folder(file["file_path"]): ("no_sheet", [])
        for file in read_table(data_dir, "model_files")
    }
    inventory |= {
        (row["organisation"], row["folder"]): (row["verdict"], parsed)
        for row, parsed in scan_folders(data_dir)
    }
    inventory.pop(None, None)

    findings = defaultdict(list)
    folder_models = {}
    sheets = []
    for path, (status, model) in validate_models(data_dir).items():
        if model:
            folder_models[parse_topic_folder(path), model["model"]] = model | {
                "model": path
            }
        else:
            findings[parse_topic_folder(path), "model_file"].append(status)
    for key, (verdict, documents) in inventory.items():
        if verdict != "ok":
            findings[key, "inventory"].append(verdict)
            continue
        sheet = parse_declared_metadata(find_dataset_roots(documents[0])[0]) | {
            "identifier": key[1],
            "delivery_id": len(sheets),
            "key": key,
        }
        for metadata in (sheet, *sheet["issues"]):
            metadata["model"] = folder_models.get((key, metadata["model"]), metadata)[
                "model"
            ]
        sheets.append(sheet)
        findings[key, "conformance"] += (
            find_violations(ET.fromstring(xml_by_folder[key]), "", rules)
            if rules
            else []
        )
        findings[key, "kind"] += [""] * (
            series_flags.get(key[1], sheet["is_series"]) != sheet["is_series"]
        )

    database = ReferenceDatabase(data_dir)
    keys_by_topic = {sheet["identifier"]: sheet["key"] for sheet in sheets}
    models = [*read_table(data_dir, "value_models"), *folder_models.values()]
    for name, rows in {
        "incoming_sheets": sheets,
        "datasheets": sheets,
        "value_models": models,
    }.items():
        database.replace(name, pa.Table.from_pylist(rows, arrow_schema(name)))
    for row in database.result("check_incoming_sheets").to_pylist():
        findings[sheets[row["delivery_id"]]["key"], "sheet"].append(row["rule"])
    for row in database.result("check_model_agreement").to_pylist():
        findings[keys_by_topic[row["topic"]], "agreement"].append(row["rule"])

    checks = ["inventory", "conformance", "sheet", "kind", "model_file", "agreement"]
    for key in inventory:
        verdict = next((check for check in checks if findings[key, check]), "ready")
        summary = {
            "findings": len(findings[key, verdict]),
            "reasons": "|".join(sorted(set(findings[key, verdict]))),
        }
        yield {"organisation": key[0], "folder": key[1], "verdict": verdict} | summary
