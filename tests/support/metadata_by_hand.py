"""Reference implementations of the sheet-file and multi-step jobs, in plain Python and SQL."""

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow as pa
from tests.support.builders import arrow_schema
from tests.support.compare import ReferenceDatabase, read_table
from tests.support.votes_by_hand import day

DATE_FIELDS = ["issued", "modified", "startDate", "endDate", "referenceDate"]
KEY_COLUMNS = ["kind", "topic", "label"]


def parse(text):
    """Parse XML and return the root element with all namespaces stripped, or None if parsing fails."""
    try:
        root = ET.fromstring(text or "")
    except ET.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
        element.attrib = {
            name.rpartition("}")[2]: value for name, value in element.attrib.items()
        }
    return root


def find_dataset_roots(document):
    elements = (
        []
        if document is None or document.tag != "transfer"
        else document.findall("datasection/Metadata/*")
    )
    return [root for root in elements if root.tag in ("Dataset", "DatasetSeries")]


def described(element):
    tags = {
        "publication_status": "publicationStatus",
        "creator_ref": "creatorRef",
        "survey_method": "surveyMethod",
    }
    tags |= {"issue_label": "issueLabel"} | {
        name: name for name in ("identifier", "title", "description")
    }
    return {
        **{name: element.findtext(tag) or None for name, tag in tags.items()},
        **{name: day(element.findtext(name)) for name in ("issued", "modified")},
        "is_series": element.tag == "DatasetSeries",
        "issues": [
            described(issue) for issue in element.findall("issues/DatasetIssue")
        ],
        "temporal_coverage": [
            {
                "start_date": day(period.findtext("startDate")),
                "end_date": day(period.findtext("endDate")),
            }
            for period in element.findall("temporalCoverage/*")
        ],
    }


def is_sheet_file(file):
    return file["file_path"].lower().endswith((".xtf", ".xml"))


def join_issue_labels(sheet):
    return "|".join(issue["issue_label"] or "" for issue in sheet["issues"] or [])


def scan_sheets(data_dir):
    columns = [
        "is_series",
        "identifier",
        "title",
        "description",
        "publication_status",
        "creator_ref",
        "modified",
    ]
    for file in filter(is_sheet_file, read_table(data_dir, "sheet_files")):
        for position, root in enumerate(
            find_dataset_roots(parse(file["file_text"])), 1
        ):
            sheet = described(root)
            yield {name: sheet[name] for name in columns} | {
                "file_path": file["file_path"],
                "position": position,
                "contact_email": root.findtext("contactPoint/ContactPoint/email")
                or None,
                "keywords": "|".join(
                    keyword.text or "" for keyword in root.findall("keywords")
                ),
                "attribute_names": "|".join(
                    attr.findtext("name", "")
                    for attr in root.findall("attributes/DatasetAttribute")
                ),
                "issue_labels": join_issue_labels(sheet),
                "coverage_count": len(sheet["temporal_coverage"]),
            }


def validate_folder(folder, documents):
    if len(documents) != 1:
        return "several_sheets" if documents else "no_sheet"
    if documents[0] is None:
        return "unreadable"
    roots = find_dataset_roots(documents[0])
    if len(roots) != 1:
        return "root_count"
    return (
        "ok"
        if roots[0].findtext("identifier", "").strip(" \t\r\n") == folder
        else "wrong_identifier"
    )


def scan_folders(data_dir):
    """Yield the inventory row and parsed sheet files for each topic folder."""
    folder_documents = defaultdict(list)
    for file in read_table(data_dir, "sheet_files"):
        parts = file["file_path"].split("/")
        if (
            len(parts) == 3
            and "." in parts[1]
            and re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", parts[1])
        ):
            folder_documents[parts[0], parts[1]] += (
                [parse(file["file_text"])] if is_sheet_file(file) else []
            )
    verdicts = {
        key: validate_folder(key[1], documents)
        for key, documents in folder_documents.items()
    }
    valid_counts = Counter(
        folder for (_, folder), verdict in verdicts.items() if verdict == "ok"
    )
    for (organisation, folder), verdict in verdicts.items():
        documents = folder_documents[organisation, folder]
        verdict = (
            "repeated_topic"
            if verdict == "ok" and valid_counts[folder] > 1
            else verdict
        )
        row = {
            "organisation": organisation,
            "folder": folder,
            "sheet_count": len(documents),
            "verdict": verdict,
        }
        yield row, documents


def get_valid_sheets(data_dir):
    candidates = []
    for row, documents in scan_folders(data_dir):
        if row["verdict"] == "ok":
            (root,) = find_dataset_roots(documents[0])
            if all(
                day(element.text)
                for element in root.iter()
                if element.tag in DATE_FIELDS
            ):
                candidates.append(
                    described(root)
                    | {"identifier": row["folder"], "delivery_id": len(candidates)}
                )
    reference_db = ReferenceDatabase(data_dir)
    reference_db.replace(
        "incoming_sheets",
        pa.Table.from_pylist(candidates, arrow_schema("incoming_sheets")),
    )
    invalid_ids = set(
        reference_db.result("check_incoming_sheets")["delivery_id"].to_pylist()
    )
    return [sheet for sheet in candidates if sheet["delivery_id"] not in invalid_ids]


def index_by_key(rows):
    return {tuple(row[name] for name in KEY_COLUMNS): row for row in rows}


def coalesce_field(name, *sources):
    return next(
        (source[name] for source in sources if source.get(name) is not None), None
    )


def bootstrap_metadata(data_dir):
    reference_db = ReferenceDatabase(data_dir)
    reference_db.replace(
        "datasheets",
        pa.Table.from_pylist(get_valid_sheets(data_dir), arrow_schema("datasheets")),
    )
    sheets = index_by_key(reference_db.result("flatten_sheet_resources").to_pylist())
    entries = index_by_key(read_table(data_dir, "catalog_entries"))
    for key in sheets.keys() | entries.keys():
        sheet, entry = sheets.get(key, {}), entries.get(key, {})
        yield {
            **dict(zip(KEY_COLUMNS, key)),
            "in_sheets": bool(sheet),
            "in_catalog": bool(entry),
            "publication_status": sheet.get("publication_status", "in_review"),
            **{
                name: coalesce_field(name, sheet, entry)
                for name in ("identifier", "title")
            },
            **{
                name: coalesce_field(name, entry, sheet)
                for name in ("issued", "modified")
            },
        }


def synchronise_sheets(data_dir):
    incoming = {sheet["identifier"]: sheet for sheet in get_valid_sheets(data_dir)}
    existing = {
        sheet["identifier"]: sheet for sheet in read_table(data_dir, "datasheets")
    }
    entries = index_by_key(read_table(data_dir, "catalog_entries"))
    for topic in incoming.keys() | existing.keys():
        new = incoming.get(topic)
        old = existing.get(topic)
        if not (new and old):
            action, sheet = ("added", new) if new else ("kept", old)
        elif new["is_series"] != old["is_series"]:
            action, sheet = "refused", old
        else:
            entry = entries.get(("S" if new["is_series"] else "D", topic, ""), {})
            dates = {
                "issued": coalesce_field("issued", entry, old),
                "modified": coalesce_field("modified", entry, old, new),
            }
            action, sheet = "replaced", new | dates
        columns = [
            "is_series",
            "title",
            "publication_status",
            "survey_method",
            "issued",
            "modified",
        ]
        fields = {name: sheet[name] for name in columns}
        yield {
            "topic": topic,
            "action": action,
            "issue_labels": join_issue_labels(sheet),
        } | fields


def find_broken_links(document):
    if document is None:
        return {("unreadable", "")}
    catalogs = document.findall("Catalog")
    datasets = document.findall("Dataset")
    if len(catalogs) != 1:
        return {("catalog_count", "")}
    linked_uris = [link.get("resource", "") for link in catalogs[0].findall("dataset")]
    dataset_uris = [dataset.get("about", "") for dataset in datasets]
    valid_publishers = [
        [organization.get("about", "")]
        for organization in document.findall("Organization")
    ]
    violations = {
        "repeated_link": [uri for uri in linked_uris if linked_uris.count(uri) > 1],
        "dangling_link": [uri for uri in linked_uris if uri not in dataset_uris],
        "unlinked_dataset": [uri for uri in dataset_uris if uri not in linked_uris],
        "repeated_dataset": [
            uri for uri in dataset_uris if dataset_uris.count(uri) > 1
        ],
        "publisher": [
            node.get("about", "")
            for node in catalogs + datasets
            if [
                publisher.get("resource", "") for publisher in node.findall("publisher")
            ]
            not in valid_publishers
        ],
    }
    return {(rule, uri) for rule, uris in violations.items() for uri in uris}


def find_link_violations(data_dir):
    files = read_table(data_dir, "release_files")
    staged = {
        f["release_id"]: f["file_bytes"]
        for f in files
        if (f["area"], f["file_name"]) == ("staged", "opendata.rdf")
    }
    for release_id, content in staged.items():
        yield from (
            {"release_id": release_id, "rule": rule, "uri": uri}
            for rule, uri in find_broken_links(parse(content))
        )
