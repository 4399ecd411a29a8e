"""Synthetic model files and external portal catalogs, most intentionally invalid, plus small metadata models."""

from tests.support import builders as build

MODEL = """INTERLIS 2.4; !! a "comment
    MODEL bare (de) AT "https://m.example/*!!" VERSION "" = TOPIC T = OID AS INTERLIS . ANYOID;
    CLASS C = integer:MANDATORY -3..9; /* gone : TEXT; "*/ text : TEXT * 2; END : INTERLIS.XMLDate; x: TEXT; END C;
    CONSTRAINTS OF bare.T.C = UNIQUE Label: text, integer; UNIQUE text; END; END T; END bare."""

# (old, new) replacements for MODEL, grouped by the expected status of the resulting file.
MODEL_CHANGES = {
    "added": [
        ("-3..9", "0.5 .. 0.50"),
        ("UNIQUE Label: text, integer; UNIQUE text;", ""),
        ("\n", "\r\n"),
    ],
    "invalid": [
        ("-3..9", "9..-3"),
        ("x: TEXT", "text: TEXT"),
        ("UNIQUE text;", "UNIQUE Text;"),
    ],
    "unreadable": [
        *[
            ("END C", "END D"),
            (".T.C", ".C.T"),
            ("2.4", "2.3"),
            ("..9", "..9.123"),
            ("* 2", "* 1234567890"),
        ],
        *[
            ('VERSION ""', 'VERSION "'),
            ('"*/', ""),
            ("x: TEXT", "x: (a, b)"),
            ("CLASS", "class"),
            ("x:", "\xa0x:"),
        ],
    ],
}


def table_model(name: str) -> str:
    """Build an INTERLIS model matching the columns of ``builders.sheet``."""
    return f"""INTERLIS 2.4; MODEL {name} (de) AT "" VERSION "" = TOPIC T =
        CLASS C = id : MANDATORY 1 .. 9; name : TEXT; END C;
        CONSTRAINTS OF {name}.T.C = UNIQUE id; END; END T; END {name}."""


def model_files() -> list[dict]:
    texts = {
        "replaced/a.ILI": MODEL,
        "unreadable/null.ili": None,
        "unreadable/more.ili": f"{MODEL} x",
        "a.txt": MODEL,
    }
    texts |= {f"conflict/{name}.ili": MODEL.replace("bare", "keys") for name in "ab"}
    for status, replacements in MODEL_CHANGES.items():
        for index, replacement in enumerate(replacements):
            name = f"New{index}" if status == "added" else "bare"
            texts[f"{status}/{index}.ili"] = MODEL.replace(*replacement).replace(
                "bare", name
            )
    return [{"file_path": path, "file_text": text} for path, text in texts.items()]


def _rules(model: str, path_prefix: str, elements: dict) -> list[dict]:
    """Flatten a nested element schema into validation rules.

    Names end in ``?`` if optional, or ``*`` if optional and repeatable. Leaves are ``(kind, constraints)`` tuples.
    """
    rules = []
    for name, spec in elements.items():
        path = path_prefix + name.rstrip("?*")
        kind, constraints = ("group", {}) if isinstance(spec, dict) else spec
        rule = {
            "model": model,
            "path": path,
            "namespace": "urn:t" if path.count("/") < 2 else "urn:d",
        }
        rule |= {
            "mandatory": name[-1] not in "?*",
            "max_occurs": None if name[-1] == "*" else 1,
            "value_kind": kind,
        }
        rules += [
            rule | constraints,
            *(_rules(model, f"{path}/", spec) if kind == "group" else []),
        ]
    return rules


def metadata_models() -> list[dict]:
    text = ("text", {})
    entry = {
        "identifier": text,
        "title": ("text", {"max_length": 9}),
        "publicationStatus?": ("text", {"codes": ["draft", "published"]}),
        "issued?": ("date", {}),
        "licenseUri?": ("uri", {}),
        "keywords*": text,
        "structureSummary?": {"StructureSummary": {"objectCount": ("count", {})}},
    }
    series = entry | {
        "issues*": {
            "DatasetIssue": entry
            | {"issueLabel": text, "isCurrentIssue?": ("boolean", {})}
        }
    }
    catalog = {
        "Catalog": {
            "datasets*": {"Dataset": entry},
            "datasetSeries*": {"DatasetSeries": series},
        }
    }
    return (
        _rules(
            "EX_Catalog", "", {"transfer": {"datasection": {"Publication": catalog}}}
        )
        + _sheet_model()
    )


def _sheet_model() -> list[dict]:
    """Build rules for the output of ``builders.sheet_xml``, which leaves class names in the transfer namespace."""

    def make_fields(names: str, kind: str = "text") -> dict:
        return dict.fromkeys(names.split(), (kind, {}))

    common_fields = {
        **make_fields(
            "identifier? title? description? publicationStatus? model? accrualPeriodicity?"
        ),
        **make_fields("surveyMethod? dataAvailableFrom? furtherUses? auxiliaryData?"),
        **make_fields("issued? modified?", "date"),
        "attributes*": {"DatasetAttribute": make_fields("name? dataType? mandatory?")},
        "temporalCoverage*": {
            "ClosedTemporalCoverage": make_fields(
                "startDate? endDate? referenceDate?", "date"
            )
        },
    }
    root = common_fields | make_fields("creatorRef accessLevel? themes* keywords*")
    root["contactPoint?"] = {
        "ContactPoint": make_fields("name? organizationUnit? email? phone? url?")
    }
    series = root | {
        "issues*": {
            "DatasetIssue": common_fields | make_fields("issueLabel? isCurrentIssue?")
        }
    }
    basket = {"Metadata*": {"Dataset*": root, "DatasetSeries*": series}}
    return [
        (
            rule | {"namespace": "urn:t"}
            if rule["path"].endswith(tuple(build.WRAPPERS.values()))
            else rule
        )
        for rule in _rules("EX_Datasheet", "", {"transfer": {"datasection": basket}})
    ]


def catalog(entries: str) -> str:
    body = f"<Publication><Catalog>{entries}</Catalog></Publication>"
    return f'<t:transfer xmlns:t="urn:t" xmlns="urn:d"><t:datasection>{body}</t:datasection></t:transfer>'


CATALOG = catalog(
    """<datasets><Dataset topic="ignored"> loose text <title> <![CDATA[<a>]]>&#98;<!-- c -->c </title>
        <keywords/><keywords>k</keywords><identifier>d</identifier><issued/><licenseUri>urn:open</licenseUri>
        <structureSummary><StructureSummary><objectCount>007</objectCount></StructureSummary></structureSummary>
    </Dataset></datasets>
    <datasetSeries><DatasetSeries>
        <issues><DatasetIssue><identifier>i1</identifier><title>One</title><issueLabel>1</issueLabel>
            <isCurrentIssue>true</isCurrentIssue><issued>2024-02-29</issued></DatasetIssue></issues>
        <issues><DatasetIssue><identifier>i2</identifier><title>Two</title><issueLabel>2</issueLabel>
        </DatasetIssue></issues>
        <identifier>s</identifier><title>Series</title><publicationStatus>draft</publicationStatus>
    </DatasetSeries></datasetSeries>"""
)

CATALOG_FAULTS = [
    ("unreadable", "</t:transfer>", ""),
    ("unexpected_element", "<keywords/>", "<colour/>"),
    ("unexpected_element", "<keywords/>", "<t:keywords/>"),
    ("repeated_element", "<keywords/>", "<title>Again</title>"),
    ("missing_element", "<issueLabel>1</issueLabel>", ""),
    ("blank_value", ">One<", "> <"),
    ("invalid_value", "2024-02-29", "2025-02-29"),
    ("invalid_value", ">true<", ">1<"),
    ("invalid_value", "007", "-7"),
    ("invalid_value", "urn:open", "urn:a b"),
    ("too_long", ">Series<", ">Long series<"),
    ("unknown_code", "draft", "Draft"),
    ("repeated_identifier", ">i2<", ">d<"),
    ("repeated_label", ">2<", ">1<"),
]


def catalog_file(file_id: int, portal_id: int, text: str | None, day: int = 1) -> dict:
    return {
        "file_id": file_id,
        "portal_id": portal_id,
        "received_at": build.at(day),
        "file_text": text,
    }


def catalog_files() -> list[dict]:
    """Build catalog file rows. The ``CATALOG_FAULTS`` variants have the lowest IDs and are their portal's latest."""
    files = [
        catalog_file(index, 1, CATALOG.replace(*change), 3)
        for index, (_, *change) in enumerate(CATALOG_FAULTS)
    ]
    files += [
        catalog_file(100, 1, CATALOG, 2),
        catalog_file(101, 1, catalog("")),
        catalog_file(102, 2, CATALOG),
    ]
    return [*files, catalog_file(103, 2, catalog("")), catalog_file(104, 3, None)]
