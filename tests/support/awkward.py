"""Generate synthetic tables with unusually high rates of nulls, blanks, ties, duplicates and malformed text."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import builders as build
from tests.support import outside_files, vote_xml

TEXTS = [
    "Wald",
    " padded ",
    "",
    " \t\n",
    "\f",
    "\xa0",
    'a "b" <c> & ]]>',
    "two\r\nlines",
    "😀 \x01",
    "_x0041_",
    None,
]
LABELS = ["2025", "2026", "q 1*~+", "Ü/2", "2026 ", "x" * 101, "é" * 40]
DAYS = [
    date(2024, 2, 29),
    date(2025, 1, 31),
    date(2026, 12, 31),
    date(1500, 1, 1),
    None,
]
STATUSES = ["published"] * 5 + ["draft", "in_review", "archived"]
URLS = [
    *(
        f"https://files.example/{name}"
        for name in ["a.b.parquet", "A_B.parquet?x=/y#z", "x%2Fc.parquet", "a+b%20c"]
    ),
    *(
        f"https://files.example/{name}"
        for name in ["%FF", "%EF%BF%BD", "50%", "%+1", "..", "", "a%5Cb", "1st", "a b"]
    ),
    *[
        "https://user@files.example/u.parquet",
        "https://files.example",
        "relative.csv",
        "?a/b",
        "",
        None,
    ],
]
GOOD_CELLS = {
    "TEXT": [
        "a",
        "007",
        '"x;""y""\nz"',
        "NULL",
        "\\",
        "😀😀😀",
        "\t",
        "<&>\x0b_x000B_",
        " b ",
    ],
    "INTEGER": ["7", "007", " +7 ", "-0", "9223372036854775807", '"12"', "-3", "100"],
    "Decimal": ["1.5", ".5", "5.", "+1e2", "-1E-400", "100.00", " 0 "],
    "boolean": ["TRUE", "n", " 1 ", "Yes", "f"],
    "DATE": ["2024-02-29", " 0001-01-01", "1899-12-31", "9999-12-31"],
    "DATETIME": [
        "2026-03-29T02:30:00",
        "2026-03-08 02:30:00.123456",
        "1800-01-01 00:00:00.5",
    ],
}
BAD_CELLS = [
    *[
        "",
        '""',
        " ",
        "\xa0 ",
        "1e999",
        "NaN",
        "1,5",
        "1d",
        "9223372036854775808",
        "٣",
        "7\n",
        "tr",
        "2025-02-29",
    ],
    *[
        "2024-03",
        "0000-01-01",
        "2026-01-01T24:00:00",
        "2026-01-01T10:00:00Z",
        'a"b',
        '"open',
        '"a"b',
        "x;y",
    ],
]
COLUMNS = [{"name": name.lower(), "data_type": name} for name in GOOD_CELLS]


class _RandomDataGenerator(random.Random):
    def sometimes(self, default, *alternatives, odds: float = 0.1):
        return self.choice(alternatives) if self.random() < odds else default

    def list_of(self, factory, max_length: int = 3) -> list | None:
        return self.sometimes(
            [factory() for _ in range(self.randint(0, max_length))], None
        )

    def attributes(self) -> list | None:
        columns = [
            column | {"mandatory": self.choice([True, False, None])}
            for column in self.sample(COLUMNS, 3)
        ]
        edge_cases = [
            None,
            [],
            [None],
            [*columns, columns[0]],
            [*columns, {"name": "shape", "data_type": " TEXT"}],
        ]
        return self.sometimes(columns, *edge_cases, odds=0.2)

    def period(self, odds: float) -> dict | None:
        random_period = dict(
            zip(
                ["start_date", "end_date", "reference_date"],
                self.choices([*DAYS, None], k=3),
            )
        )
        return self.sometimes(
            {"start_date": DAYS[0]}, random_period, random_period, None, odds=odds
        )

    def described(self) -> dict:
        optional_fields = [
            "survey_method",
            "data_available_from",
            "further_uses",
            "auxiliary_data",
        ]
        return {name: self.choice(TEXTS) for name in optional_fields} | {
            "issued": self.choice(DAYS),
            "modified": self.choice(DAYS),
            "model": self.sometimes(
                self.choice(["limits", "keys", "bare", None, " "]), "unknown"
            ),
            "attributes": self.attributes(),
            "temporal_coverage": self.list_of(lambda: self.period(0.1)),
        }

    def contact(self) -> dict | None:
        random_contact = {
            name: self.choice(TEXTS)
            for name in ("name", "organization_unit", "email", "url")
        }
        return self.sometimes(build.CONTACT, None, {}, random_contact, odds=0.3)

    def frequency(self) -> str | None:
        return self.choice(["monthly", "Monthly", "daily", "biannually", "", None])

    def sheet(self, topic: str, is_series: bool) -> dict:
        def make_issue(label: str) -> dict:
            return self.described() | {
                "identifier": f"{topic}.{label}",
                "issue_label": label,
                "title": self.choice(TEXTS),
                "description": self.choice(TEXTS),
                "publication_status": self.choice(STATUSES),
                "is_current_issue": self.choice([True, False, None]),
                "accrual_periodicity": self.frequency(),
            }

        labels = self.sample(LABELS, self.randint(0, 4)) if is_series else []
        return build.sheet(topic, **self.described()) | {
            "title": self.sometimes("Title", *TEXTS[:-1]),
            "is_series": is_series,
            "publication_status": self.choice(STATUSES),
            "creator_ref": self.sometimes(
                self.choice(["stats", "water"]), "Stats", odds=0.05
            ),
            "access_level": self.choice(["open", "secret", None]),
            "accrual_periodicity": self.frequency(),
            "contact_point": self.contact(),
            "themes": self.list_of(
                lambda: self.choice(["water", "air", "tax", "Tax", None])
            ),
            "keywords": self.list_of(lambda: self.choice(TEXTS)),
            "issues": self.sometimes([make_issue(label) for label in labels], None),
        }

    def entry(self, kind: str, topic: str, label: str) -> dict:
        def make_term() -> dict | None:
            return self.sometimes(
                {"code": "air", "uri": "https://t.example/a"},
                None,
                {"code": " "},
                {"uri": ""},
                odds=0.2,
            )

        def make_distribution() -> dict | None:
            name = f"f{self.randrange(400)}"
            base = build.distribution(
                name, self.choice(["csv", "xlsx", "parquet", "PARQUET", "other", None])
            )
            edge_cases = [base | {"download_url": self.choice(URLS)}] * 6 + [
                None,
                base | {"distribution_uri": None},
            ]
            return self.sometimes(base, *edge_cases, odds=0.4)

        base_entry = build.entry(kind, f"e{self.randrange(150)}")
        return (base_entry | self.sometimes({}, self.described(), odds=0.4)) | {
            "topic": topic,
            "label": label,
            "identifier": self.sometimes(
                base_entry["identifier"], "a.b", "a-b", "ä", ""
            ),
            "resource_uri": self.sometimes(
                base_entry["resource_uri"],
                build.SETTINGS["catalogUri"],
                "http:///x",
                odds=0.05,
            ),
            "title": self.sometimes("Stored", *TEXTS, odds=0.4),
            "publication_status": self.choice(STATUSES),
            "is_current_issue": self.choice([True, False, None]),
            "landing_page": self.sometimes(None, *TEXTS),
            "license_uri": self.choice(TEXTS),
            "origin": self.choice(TEXTS),
            "creator": self.sometimes(
                base_entry["creator"],
                None,
                {},
                {"office_uri": "mailto:a@b", "name": "Gone"},
                odds=0.3,
            ),
            "contact_point": self.contact(),
            "keywords": self.list_of(lambda: self.choice([*TEXTS, "WALD "])),
            "themes": self.list_of(make_term),
            "access_rights": make_term(),
            "accrual_periodicity": make_term(),
            "temporal_coverage": self.list_of(lambda: self.period(0.3), 2),
            "structure_summary": self.choice(
                [None, {}, {"object_count": self.randrange(9), "attribute_count": 2}]
            ),
            "quality_summary": self.choice([None, {"status": "passed", "errors": "0"}]),
            "distributions": self.list_of(make_distribution, 4),
        }

    def file(self, attributes: list | None) -> list[str]:
        columns = [column or COLUMNS[0] for column in attributes or COLUMNS[:2]]
        header = ";".join(column["name"] for column in columns)
        edge_case_headers = [
            header + ";",
            header.upper(),
            "a;A; ",
            '"' + header,
            "",
            header.rpartition(";")[0],
        ]
        lines = [
            self.sometimes("", chr(0xFEFF)) + self.sometimes(header, *edge_case_headers)
        ]
        bad_cell_rate = self.choice([0, 0, 0.2])
        for _ in range(self.choice([0, 1, 1, 2, 6])):
            cells = (
                self.choice(GOOD_CELLS.get(column["data_type"], [""]))
                for column in columns
            )
            lines.append(
                ";".join(
                    self.sometimes(cell, *BAD_CELLS, odds=bad_cell_rate)
                    for cell in cells
                )
            )
        return lines


def _make_value_models() -> list[dict]:
    numeric_rule = {
        "value_kind": "number",
        "min_value": Decimal("0.00"),
        "max_value": Decimal("100.00"),
    }
    rules = [
        None,
        {"name": "text", "value_kind": "text", "max_length": 3, "mandatory": True},
        {"name": "text", "value_kind": "number"},
        {"name": "decimal"} | numeric_rule,
        {"name": "integer"} | numeric_rule | {"max_value": None},
        {"name": "date", "value_kind": "date"},
        {"name": "boolean", "value_kind": None, "mandatory": True},
    ]
    unique_keys = [
        ["integer"],
        [],
        None,
        ["absent"],
        ["text", None],
        ["text", "integer"],
        ["boolean", "boolean"],
    ]
    return [
        {"model": "limits", "field_rules": rules},
        {"model": "keys", "unique_keys": unique_keys},
        {"model": "bare"},
    ]


def _generate_deliveries(
    rng: _RandomDataGenerator,
    series_flags: dict[str, bool],
    accepted_sheets: dict[str, dict],
) -> dict[str, list]:
    deliveries, incoming_sheets, records = [], [], []
    midnight = datetime(2026, 3, 31, 22, tzinfo=timezone.utc)
    latest_sheets = dict(accepted_sheets)
    for delivery_id in range(400):
        topic = rng.choice(list(series_flags))
        is_series = rng.sometimes(
            series_flags[topic],
            not series_flags[topic],
            odds=0.05 if topic in accepted_sheets else 0.3,
        )
        request = build.delivery(delivery_id, topic) | {
            "is_series": is_series,
            "label": rng.sometimes(rng.choice(LABELS[:4]), *LABELS, None, " \n"),
            "publication_mode": rng.sometimes(
                "delivery", "repository-metadata", "Delivery"
            ),
            "metadata_file": rng.choice([None, None, "meta.xtf"]),
            "data_file": rng.sometimes("data.csv", None, "", odds=0.3),
            "submitted_at": midnight
            + timedelta(days=delivery_id // 80, seconds=rng.choice([-1, 0])),
        }
        incoming_sheet = rng.sheet(topic, is_series)
        if topic in accepted_sheets and is_series == series_flags[topic]:
            field = rng.choice(list(incoming_sheet))
            incoming_sheet = rng.choice(
                [incoming_sheet, latest_sheets[topic] | {field: incoming_sheet[field]}]
            )
        faults = [
            {"identifier": None},
            {"publication_status": None},
            {"creator_ref": None},
            {"description": None},
        ]
        if is_series:
            faults += [
                {
                    "issues": [
                        build.issue("2025"),
                        build.issue("2025", title="Again"),
                        None,
                        build.issue(""),
                    ]
                }
            ] * 3
        incoming_sheet = incoming_sheet | rng.sometimes({}, *faults)
        effective_sheet = (
            incoming_sheet
            if request["metadata_file"]
            else rng.choice([accepted_sheets, latest_sheets]).get(topic, incoming_sheet)
        )
        label = (request["label"] or "").strip()
        issue_attributes = next(
            (
                i.get("attributes")
                for i in effective_sheet["issues"] or []
                if i and i["issue_label"] == label
            ),
            None,
        )
        lines = build.records(
            delivery_id, *rng.file(issue_attributes or effective_sheet["attributes"])
        )
        records += [
            line | {"record_no": line["record_no"] * 3}
            for line in rng.sometimes(lines, lines[1:], odds=0.04)
        ]
        incoming_sheets += [
            incoming_sheet | {"delivery_id": delivery_id}
        ] * rng.sometimes(1, 0, 2, odds=0.05)
        deliveries.append(request)
        if (
            request["metadata_file"]
            and is_series == series_flags[topic]
            and incoming_sheet["identifier"]
        ):
            latest_sheets[topic] = incoming_sheet
    rng.shuffle(records)
    return {
        "deliveries": deliveries,
        "incoming_sheets": incoming_sheets,
        "csv_records": records + build.records(-1, "a", "b;c"),
    }


def _generate_sheet_files(
    rng: _RandomDataGenerator, series_flags: dict[str, bool]
) -> list[dict]:
    files = {
        "top.xml": "<other/>",
        "org/nodot/meta.xtf": "",
        "org/a.b/c/deep.xtf": "",
        "org/empty.folder/readme": "hi",
    }
    for topic, is_series in series_flags.items():
        for organisation in ["org", "other"][: rng.sometimes(1, 2)]:
            fields = rng.sheet(topic, rng.sometimes(is_series, not is_series, odds=0.2))
            edge_cases = [
                {"identifier": f" {topic}\n"},
                {"identifier": topic.upper()},
                {"modified": "2025-02-29"},
            ]
            fields |= rng.sometimes(
                {},
                *edge_cases,
                {"temporal_coverage": [{"end_date": " 2025-01-01"}]},
                odds=0.3,
            )
            text = (
                build.sheet_xml(*[fields] * rng.sometimes(1, 0, 2))
                .replace("\f", "")
                .replace("\x01", "")
            )
            for name in ["meta.XTF", "copy.xml"][: rng.sometimes(1, 2, odds=0.05)]:
                files[f"{organisation}/{topic}/{name}"] = rng.sometimes(
                    text, text[:-3], text + "<more/>", ""
                )
    return [{"file_path": path, "file_text": text} for path, text in files.items()]


def _generate_rdf(rng: _RandomDataGenerator) -> str:
    def render_uri_attribute(attribute: str, *values: str) -> str:
        return rng.sometimes(
            f' r:{attribute}="{rng.choice(values)}"', "", f' {attribute}="{values[0]}"'
        )

    def render_publishers() -> str:
        return (
            f"<publisher{render_uri_attribute('resource', 'p', 'p', 'p', 'c')}/>"
            * rng.sometimes(1, 0, 2)
        )

    creator = '<creator><Organization r:about="c"/></creator>'
    links = "".join(
        f"<dataset{render_uri_attribute('resource', *'abc')}/>"
        for _ in range(rng.randint(0, 3))
    )
    datasets = "".join(
        f"<Dataset{render_uri_attribute('about', *'abc')}>{render_publishers()}{creator}</Dataset>"
        for _ in range(2)
    )
    catalogs = (
        f"<Catalog{render_uri_attribute('about', 'all')}>{render_publishers()}{links}</Catalog>"
        * rng.sometimes(1, 0, 2)
    )
    return f"<r:RDF xmlns:r='urn:r'>{catalogs}<Organization{render_uri_attribute('about', 'p')}/>{datasets}</r:RDF>"


def _generate_release_files(rng: _RandomDataGenerator) -> list[dict]:
    def maybe_corrupt(text: str) -> str | bytes | None:
        return rng.sometimes(
            text,
            None,
            "",
            text[:-1],
            text + " x",
            f"[{text}]",
            f"{text}, 1",
            b"\xff" + text.encode(),
        )

    rows = []
    for index in range(80):
        release_id = f"r{index}"
        artifacts = {
            "datasheets": f"datasheets-{release_id}.xtf",
            "catalog": f"published-catalog-{release_id}.xtf",
        }
        artifacts["views"] = f"catalog-{release_id}.db"
        fields = {
            "schemaVersion": rng.sometimes(1, 1.0, "1", True, 2),
            "releaseId": rng.sometimes(release_id, 7, "-"),
        } | artifacts
        manifest = {
            key: rng.sometimes(value, None, [value])
            for key, value in fields.items()
            if rng.random() > 0.05
        }
        files = {
            "current.json": maybe_corrupt(json.dumps(manifest)),
            "opendata.rdf": maybe_corrupt(_generate_rdf(rng)),
        }
        files |= {
            file_name: rng.sometimes("data", "", None)
            for file_name in [*artifacts.values(), "Z.csv"]
        }
        for file_name, content in files.items():
            for area, area_content in [
                ("staged", content),
                ("public", rng.sometimes(content, None, "other")),
            ]:
                row = build.release_file(release_id, area, file_name, area_content) | {
                    "stored_at": build.at(rng.randint(1, 9))
                }
                rows += [row] * rng.sometimes(1, 0, 2)
        source_id = rng.sometimes(
            f"r{index - 1}", release_id, f"r{rng.randrange(80)}", None, 5, odds=0.07
        )
        rows.append(
            build.release_file(
                release_id,
                "log",
                "report.json",
                maybe_corrupt(json.dumps({"sourceReleaseId": source_id})),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_vote_files(rng: _RandomDataGenerator) -> list[dict]:
    valid_xml = vote_xml.GOOD
    variants = [
        valid_xml,
        valid_xml.replace("YesVotes>30", "YesVotes>29", 1).replace(
            "NoVotes>15", "NoVotes>16", 1
        ),
        valid_xml.replace(">false<", ">true<"),
        valid_xml.replace(">0042<", ">42<"),
        valid_xml.replace("Total>80", "Total>1000000", 1),
        valid_xml.replace("Town 999", "é" * 101),
        valid_xml.replace("2026-06-14", "2026-09-27"),
        vote_xml.document(vote_xml.PUBLISHED_VOTES[0]),
    ]
    texts = [text for text, _, _ in vote_xml.INVALID_FILE_CASES.values()] + rng.choices(
        variants, k=40
    )
    rng.shuffle(texts)
    return [
        vote_xml.vote_file(file_id, text, rng.randint(1, 8), rng.randint(9, 11))
        for file_id, text in enumerate(texts)
    ]


def _generate_vote_archive(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    vote_dates = [date(2026, month, 14) for month in range(1, 7)]
    keys = [
        (sender_id, vote_date, vote_id, municipality_id)
        for sender_id in (1, 2, 9)
        for vote_date in vote_dates
        for vote_id in "abC"
        for municipality_id in ("999", "1000", "01000")
    ]
    for sender_id, vote_date, vote_id, municipality_id in rng.sample(keys, 130):
        count_columns = [
            "ja_stimmen",
            "nein_stimmen",
            "stichfrage_hauptvorlage_stimmen",
            "stichfrage_gegenvorschlag_stimmen",
        ]
        count_columns += [
            "stimmen_ohne_antwort",
            "stimmrechtsausweise_urne",
            "stimmrechtsausweise_brieflich",
        ]
        noon = datetime(
            vote_date.year, vote_date.month, vote_date.day, 12, tzinfo=timezone.utc
        )
        row = build.vote_archive_row(sender_id, vote_date, vote_id, municipality_id) | {
            name: rng.choice([None, 0, 3, 5, 5]) for name in count_columns
        }
        row |= {
            "geschaeftstyp": {"a": "vorlage", "b": "gegenvorschlag", "C": "stichfrage"}[
                vote_id
            ],
            "geschaeftsgruppe_id": rng.sometimes("a", vote_id),
            "bund_id": rng.choice(["07", "7", None]),
            "ebene": rng.sometimes("bund", "kanton"),
            "kurztitel": rng.choice(TEXTS),
            "stimmberechtigte": rng.choice([0, 15, 30, 70]),
            "vollstaendig_ausgezaehlt": rng.sometimes(True, False),
            "freigegeben_am": rng.choice(
                [
                    None,
                    noon,
                    noon - timedelta(microseconds=1),
                    noon + timedelta(hours=11),
                ]
            ),
            "stimmbeteiligung_prozent": rng.choice(
                [None, *map(Decimal, ["0.00", "0.50", "53.90", "100.00"])]
            ),
        }
        rows += [row] * rng.sometimes(1, 3)
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all non-static input tables, satisfying only the invariants the jobs may rely on."""
    rng = _RandomDataGenerator(seed)
    series_flags = {f"t.{index}": index % 2 == 0 for index in range(36)} | {
        "t." + "long" * 55: True,
        "t.ü *+~": False,
    }
    accepted_sheets = {
        topic: rng.sheet(topic, is_series)
        for topic, is_series in list(series_flags.items())[8:]
    }
    keys = [
        (kind, topic, label)
        for topic in series_flags
        for kind, label in [("D", ""), ("S", ""), *zip("III", LABELS)]
    ]
    return {
        "datasheets": list(accepted_sheets.values()),
        "catalog_entries": [rng.entry(*key) for key in rng.sample(keys, 130)],
        "value_models": _make_value_models(),
        "model_files": outside_files.model_files(),
        "metadata_models": outside_files.metadata_models(),
        "catalog_files": outside_files.catalog_files(),
        **_generate_deliveries(rng, series_flags, accepted_sheets),
        "sheet_files": _generate_sheet_files(rng, series_flags),
        "release_files": _generate_release_files(rng),
        "vote_files": _generate_vote_files(rng),
        "vote_archive": _generate_vote_archive(rng),
    }
