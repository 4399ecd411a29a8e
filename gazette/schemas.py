"""Static schemas of the portal's tables, defined as DDL strings."""

from pyspark.sql.types import StructType

RESOURCE_KEY = ["kind", "topic", "label"]
DATASET, SERIES, ISSUE = "D", "S", "I"

STATUSES = ["draft", "in_review", "published", "archived"]

# Optional text fields shared by sheets, issues and catalog entries.
OPTIONAL_TEXTS = [
    "model",
    "survey_method",
    "data_available_from",
    "further_uses",
    "auxiliary_data",
]

ATTRIBUTE = """struct<
    name string, data_type string, description string, unit string, codelist string, mandatory boolean>"""
PERIOD = "struct<start_date date, end_date date, reference_date date>"
CONTACT = "struct<name string, organization_unit string, email string, phone string, url string>"
AGENT = "struct<office_uri string, name string, abbreviation string, email string, office_at_web string>"
TERM = "struct<code string, uri string>"
DISTRIBUTION = "struct<distribution_uri string, access_url string, download_url string, format string>"

_DESCRIPTIVE_FIELDS = f"""
    identifier string, title string, description string, publication_status string,
    issued date, modified date, model string, survey_method string, data_available_from string,
    further_uses string, auxiliary_data string,
    attributes array<{ATTRIBUTE}>, temporal_coverage array<{PERIOD}>"""

SHEET = f"""{_DESCRIPTIVE_FIELDS},
    is_series boolean, creator_ref string, access_level string, accrual_periodicity string,
    contact_point {CONTACT}, themes array<string>, keywords array<string>,
    issues array<struct<{_DESCRIPTIVE_FIELDS},
        issue_label string, is_current_issue boolean, accrual_periodicity string>>"""

CATALOG_ENTRY = f"""topic string, kind string, label string, {_DESCRIPTIVE_FIELDS},
    is_current_issue boolean, resource_uri string, landing_page string, license_uri string,
    origin string, creator {AGENT}, contact_point {CONTACT}, keywords array<string>,
    themes array<{TERM}>, access_rights {TERM}, accrual_periodicity {TERM},
    structure_summary struct<object_count bigint, attribute_count int>,
    quality_summary struct<status string, errors string, validated_at string, report_url string>,
    distributions array<{DISTRIBUTION}>, publisher {AGENT}"""

CATALOG_HEADER = f"""catalog_uri string, title string, description string, homepage string, modified date,
    publisher {AGENT}, agents array<{AGENT}>"""

OFFICE = """identifier string, name string, abbreviation string, phone_number string, email string,
    office_at_web string"""

# The published columns of a vote result, in file order.
VOTE_RESULT = {
    "abstimmungstag": "date",
    "geschaeft_id": "string",
    "hauptgeschaeft_id": "string",
    "geschaeftsgruppe_id": "string",
    "bund_id": "string",
    "ebene": "string",
    "einflussbereich_id": "string",
    "titel": "string",
    "kurztitel": "string",
    "geschaeftstyp": "string",
    "gemeinde_bfs_nr": "string",
    "gemeinde_name": "string",
    "stimmberechtigte": "bigint",
    "stimmberechtigte_schweizer": "bigint",
    "stimmberechtigte_auslandschweizer": "bigint",
    "stimmberechtigte_maennlich": "bigint",
    "stimmberechtigte_weiblich": "bigint",
    "stimmrechtsausweise_urne": "bigint",
    "stimmrechtsausweise_brieflich": "bigint",
    "vollstaendig_ausgezaehlt": "boolean",
    "freigegeben_am": "timestamp",
    "gesperrt_am": "timestamp",
    "stimmbeteiligung_prozent": "decimal(5,2)",
    "stimmzettel_eingegangen": "bigint",
    "stimmzettel_ungueltig": "bigint",
    "stimmzettel_leer": "bigint",
    "stimmzettel_gueltig": "bigint",
    "ja_stimmen": "bigint",
    "nein_stimmen": "bigint",
    "stichfrage_hauptvorlage_stimmen": "bigint",
    "stichfrage_gegenvorschlag_stimmen": "bigint",
    "stimmen_ohne_antwort": "bigint",
}

TABLE_SCHEMAS = {
    "offices": OFFICE,
    "portal_settings": "setting_key string, setting_value string",
    "datasheets": SHEET,
    "sheet_files": "file_path string, file_text string",
    "value_models": """model string,
        field_rules array<struct<name string, value_kind string, mandatory boolean,
            min_value decimal(18,2), max_value decimal(18,2), max_length int>>,
        unique_keys array<array<string>>""",
    "model_files": "file_path string, file_text string",
    "metadata_models": """model string, path string, namespace string, mandatory boolean, max_occurs int,
        value_kind string, max_length int, codes array<string>""",
    "catalog_entries": CATALOG_ENTRY,
    "catalog_files": "file_id bigint, portal_id bigint, received_at timestamp, file_text string",
    "deliveries": """delivery_id bigint, topic string, label string, is_series boolean,
        publication_mode string, metadata_file string, data_file string, submitted_at timestamp""",
    "incoming_sheets": f"delivery_id bigint, {SHEET}",
    "csv_records": "delivery_id bigint, record_no bigint, record_text string",
    "release_files": "release_id string, area string, file_name string, stored_at timestamp, file_bytes binary",
    "vote_files": "file_id bigint, sender_id bigint, file_name string, received_at timestamp, file_text string",
    "vote_archive": "sender_id bigint, "
    + ", ".join(f"{name} {ddl}" for name, ddl in VOTE_RESULT.items()),
}


def column_names(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).names
