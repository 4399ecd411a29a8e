"""Builders for valid synthetic rows. Tests override only the fields they need."""

from datetime import date, datetime, timezone
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazette import schemas

BASE = "https://portal.example"
DOWNLOADS = "https://files.example/open"
SETTINGS = {
    "baseUri": BASE,
    "downloadBase": DOWNLOADS,
    "publisher": "stats",
    "title": "Data & more",
    "description": "A made-up portal",
    "datasetPath": "/datasets/",
    "seriesPath": "/series/",
    "issuePath": "/issues/",
    "organization": "region",
    "catalogUri": f"{BASE}/catalog/export",
    "publisherUri": "https://region.example/",
    "publisherName": "The Region",
    "license": "https://terms.example/open",
    "language": "https://terms.example/DEU",
    "fileTypeBase": "https://terms.example/type/",
    "mediaTypeBase": "https://terms.example/media/",
    "theme.water": "https://terms.example/ENVI",
    "theme.air": "https://terms.example/ENVI",
    "theme.tax": "https://terms.example/ECON",
    "access.open": "https://terms.example/FREE",
    "frequency.monthly": "https://terms.example/MONTHLY",
}
OFFICES = [
    {
        "identifier": "stats",
        "name": "Statistik & Daten",
        "email": "mailto:stats@region.example",
    },
    {
        "identifier": "water",
        "name": " Amt für Wasser ",
        "abbreviation": "",
        "phone_number": "000 555 01",
    },
]
CONTACT = {"name": "Help desk", "email": "mailto:desk@region.example"}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except offices and settings, which have defaults."""
    settings = [
        {"setting_key": key, "setting_value": value} for key, value in SETTINGS.items()
    ]
    tables = {"offices": OFFICES, "portal_settings": settings} | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_file(path: Path, content: str, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode(encoding))


def at(day: int, hour: int = 10) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def attribute(name: str, data_type: str = "TEXT", mandatory: bool = False) -> dict:
    return {"name": name, "data_type": data_type, "mandatory": mandatory}


def sheet(identifier: str, **changes) -> dict:
    return {
        "identifier": identifier,
        "title": f"About {identifier}",
        "description": "Figures",
        "publication_status": "published",
        "is_series": "issues" in changes,
        "creator_ref": "stats",
        "contact_point": CONTACT,
        "attributes": [attribute("id", "INTEGER", True), attribute("name")],
    } | changes


def issue(label: str, **changes) -> dict:
    return {
        "identifier": f"issue.{label}",
        "issue_label": label,
        "publication_status": "published",
    } | changes


def distribution(entry_id: str, file_format: str = "parquet", **changes) -> dict:
    return {
        "distribution_uri": f"{BASE}/dataset/{entry_id}/distribution/{file_format}",
        "access_url": f"{BASE}/datasets/{entry_id}",
        "download_url": f"{DOWNLOADS}/{entry_id}.{file_format}",
        "format": file_format,
    } | changes


def entry(kind: str, topic: str, label: str = "", **changes) -> dict:
    identifier = f"{topic}.{label}" if label else topic
    return {
        "kind": kind,
        "topic": topic,
        "label": label,
        "identifier": identifier,
        "title": f"About {identifier}",
        "description": "Stored figures",
        "publication_status": "published",
        "issued": date(2020, 1, 1),
        "modified": date(2021, 1, 1),
        "resource_uri": f"{BASE}/dataset/{identifier}",
        "creator": {"office_uri": f"{BASE}/agent/stats", "name": "Old name"},
        "contact_point": CONTACT,
        "distributions": [] if kind == "S" else [distribution(identifier)],
    } | changes


def delivery(delivery_id: int, topic: str, **changes) -> dict:
    return {
        "delivery_id": delivery_id,
        "topic": topic,
        "is_series": "label" in changes,
        "publication_mode": "delivery",
        "data_file": "data.csv",
        "submitted_at": at(1),
    } | changes


def records(delivery_id: int, *lines: str) -> list[dict]:
    return [
        {"delivery_id": delivery_id, "record_no": index, "record_text": line}
        for index, line in enumerate(lines)
    ]


WRAPPERS = {
    "contact_point": "ContactPoint",
    "attributes": "DatasetAttribute",
    "issues": "DatasetIssue",
    "temporal_coverage": "ClosedTemporalCoverage",
}


def _render_elements(fields: dict) -> str:
    xml_text = ""
    for name, value in fields.items():
        first, *rest = name.split("_")
        tag = "d:" + first + "".join(word.title() for word in rest)
        for item in (
            value if isinstance(value, list) else [] if value is None else [value]
        ):
            if name in WRAPPERS:
                content = f"<{WRAPPERS[name]}>{_render_elements(item or {})}</{WRAPPERS[name]}>"
            else:
                content = escape(
                    str(item).lower() if isinstance(item, bool) else str(item or ""),
                    {"\r": "&#13;"},
                )
            xml_text += f"<{tag}>{content}</{tag}>"
    return xml_text


def sheet_xml(*sheets: dict) -> str:
    roots = ""
    for fields in sheets:
        tag = "d:DatasetSeries" if fields["is_series"] else "d:Dataset"
        roots += f"<{tag}>{_render_elements({name: value for name, value in fields.items() if name != 'is_series'})}</{tag}>"
    basket = f"<d:Metadata>{roots}</d:Metadata>"
    return f'<transfer xmlns="urn:t" xmlns:d="urn:d"><datasection>{basket}</datasection></transfer>'


def sheet_file(fields: dict, organisation: str = "org") -> dict:
    return {
        "file_path": f"{organisation}/{fields['identifier']}/meta.xtf",
        "file_text": sheet_xml(fields),
    }


def release_file(
    release_id: str, area: str, name: str, content: bytes | str | None
) -> dict:
    content = content.encode() if isinstance(content, str) else content
    return {
        "release_id": release_id,
        "area": area,
        "file_name": name,
        "stored_at": at(1),
        "file_bytes": content,
    }


def vote_archive_row(
    sender_id: int,
    vote_date: date,
    vote_id: str,
    municipality_id: str,
    yes_votes: int = 6,
    no_votes: int = 4,
    **changes,
) -> dict:
    return {
        "sender_id": sender_id,
        "abstimmungstag": vote_date,
        "geschaeft_id": vote_id,
        "geschaeftsgruppe_id": vote_id,
        "ebene": "bund",
        "einflussbereich_id": "1",
        "titel": "A made-up vote",
        "geschaeftstyp": "vorlage",
        "gemeinde_bfs_nr": municipality_id,
        "gemeinde_name": f"Town {municipality_id}",
        "stimmberechtigte": 2 * (yes_votes + no_votes),
        "vollstaendig_ausgezaehlt": True,
        "stimmzettel_eingegangen": yes_votes + no_votes,
        "stimmzettel_ungueltig": 0,
        "stimmzettel_leer": 0,
        "stimmzettel_gueltig": yes_votes + no_votes,
        "ja_stimmen": yes_votes,
        "nein_stimmen": no_votes,
    } | changes
