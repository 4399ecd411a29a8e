"""Bidirectional mapping between nested rows and the elements of an XML transfer.

The mapping is derived from the Spark schema: a field becomes an element named in camelCase, an array repeats its
element, and a struct is wrapped in an additional element named after its class.
"""

import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from gazette.functions import markup
from gazette.functions.rules import any_of
from gazette.functions.text import null_if_empty
from gazette.functions.values import INTEGER, cast_matching, to_date
from gazette.settings import Settings
from gazette.sources.xml import Each, First, Layout, Value

# Class names for each struct field. All are accepted on read; the first is used on write.
CLASSES = {
    "attributes": ["DatasetAttribute"],
    "temporal_coverage": ["TemporalCoverage", "ClosedTemporalCoverage"],
    "contact_point": ["ContactPoint"],
    "issues": ["DatasetIssue"],
    "creator": ["Office"],
    "publisher": ["Office"],
    "agents": ["Office"],
    "themes": ["ThemeAssignment"],
    "access_rights": ["AccessRights"],
    "accrual_periodicity": ["AccrualPeriodicity"],
    "structure_summary": ["StructureSummary"],
    "quality_summary": ["QualitySummary"],
    "distributions": ["Distribution"],
}

# Fields whose classes belong to the base model and are written with its namespace prefix.
BASE_FIELDS = ["attributes", "temporal_coverage", "contact_point"]

# Overrides for element names that cannot be derived from the field name.
ELEMENT_NAMES = {
    "label": "issueLabel",
    "themes.code": "localTheme",
    "themes.uri": "themeUri",
    "access_rights.code": "localAccessLevel",
    "access_rights.uri": "accessRightsUri",
    "accrual_periodicity.code": "localFrequency",
    "accrual_periodicity.uri": "frequencyUri",
    "distributions.access_url": "accessURL",
    "distributions.download_url": "downloadURL",
}

TEXT, STRUCTURE = "string", "structure"
XML_BOOLEAN_PATTERN = "true|false|1|0"

# Looks up a field by name in a row (``F.col``) or a struct.
Getter = Callable[[str], Column]


def camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


@dataclass(frozen=True)
class Models:
    """Names and namespaces of the models used to write and validate transfers."""

    transfer_namespace: str = "http://standards.example/xtf/2.4/Transfer"
    base_namespace: str = "http://standards.example/xtf/2.4/Base"
    sheet_namespace: str = "http://standards.example/xtf/2.4/Datasheet"
    catalog_namespace: str = "http://standards.example/xtf/2.4/Catalog"
    base_model: str = "EX_Base"
    sheet_model: str = "EX_Datasheet"
    catalog_model: str = "EX_Catalog"

    @classmethod
    def from_settings(cls, settings: Settings) -> "Models":
        """Build from settings, where each field can be overridden by its camelCase name, e.g. ``catalogNamespace``."""
        return cls(
            **{
                name: settings.get(camel_case(name)) or default
                for name, default in asdict(cls()).items()
            }
        )


@dataclass(frozen=True)
class Element:
    """The XML element for one field. ``content`` is the Spark type of its text, or ``STRUCTURE``."""

    field: str
    name: str
    repeats: bool
    content: str
    children: list["Element"]

    @property
    def classes(self) -> list[str]:
        return CLASSES[self.field] if self.children else []

    @property
    def path(self) -> str:
        """The path to the element's text or to its children."""
        return f"{self.name}/{'|'.join(self.classes)}" if self.children else self.name


def schema_to_elements(
    schema: str | StructType, exclude: Collection[str] = (), owner: str = ""
) -> list[Element]:
    """Return the element definitions for the fields of a schema, given as a ``StructType`` or DDL string."""

    def to_element(field: StructField) -> Element:
        is_array = isinstance(field.dataType, ArrayType)
        item_type = field.dataType.elementType if is_array else field.dataType
        name = ELEMENT_NAMES.get(owner + field.name, camel_case(field.name))
        if isinstance(item_type, StructType):
            return Element(
                field.name,
                name,
                is_array,
                STRUCTURE,
                schema_to_elements(item_type, owner=f"{field.name}."),
            )
        return Element(field.name, name, is_array, item_type.simpleString(), [])

    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [to_element(field) for field in fields if field.name not in exclude]


def build_layout(elements: list[Element], keep_empty: Collection[str] = ()) -> Layout:
    """Build the XML reader layout, which preserves the nested structure but reads every value as a string.

    If a single-valued element repeats, the first is used. Empty values become null unless listed in ``keep_empty``.
    """
    layout = {}
    for element in elements:
        fields = build_layout(element.children) if element.children else None
        if element.repeats:
            layout[element.field] = Each(element.path, fields)
        elif fields or element.field in keep_empty:
            layout[element.field] = First(element.path, fields)
        else:
            layout[element.field] = Value(element.path, trim=False)
    return layout


def find_content_paths(content_type: str, elements: list[Element]) -> Iterator[str]:
    """Recursively yield the paths of all elements with the given content type."""
    for element in elements:
        if element.content == content_type:
            yield element.path
        yield from (
            f"{element.path}/{child_path}"
            for child_path in find_content_paths(content_type, element.children)
        )


def parse_text(text: Column, content_type: str) -> Column:
    """Cast an element's untrimmed text to ``content_type``, returning null if it is empty or invalid."""
    if content_type == TEXT:
        return null_if_empty(text)
    if content_type == "date":
        return to_date(text)
    return cast_matching(
        text,
        XML_BOOLEAN_PATTERN if content_type == "boolean" else INTEGER,
        content_type,
    )


def _needs_parsing(element: Element) -> bool:
    if element.children:
        return any(map(_needs_parsing, element.children))
    return element.repeats or element.content != TEXT


def parse_fields(get_field: Getter, elements: list[Element]) -> dict[str, Column]:
    """Return typed columns for the fields that still need parsing after being read with ``build_layout``."""

    def parse_field(element: Element) -> Column:
        def parse_item(item: Column) -> Column:
            if not element.children:
                return parse_text(item, element.content)
            parsed = item
            for name, value in parse_fields(item.getField, element.children).items():
                parsed = parsed.withField(name, value)
            return parsed

        return (
            F.transform(get_field(element.field), parse_item)
            if element.repeats
            else parse_item(get_field(element.field))
        )

    return {
        element.field: parse_field(element)
        for element in elements
        if _needs_parsing(element)
    }


def render_fields(
    get_field: Getter, elements: list[Element], prefix: str = ""
) -> Column:
    """Serialize fields to XML, omitting nulls and all-null structs. Null array entries become empty elements."""

    def render_field(element: Element) -> Column:
        name = prefix + element.name
        inner_prefix = "b:" if element.field in BASE_FIELDS else prefix

        def render_content(item: Column) -> Column:
            if element.children:
                fields = render_fields(item.getField, element.children, inner_prefix)
                return markup.element(inner_prefix + element.classes[0], fields)
            text = (
                markup.escape(item) if element.content == TEXT else item.cast("string")
            )
            return markup.concat_elements(text) if element.repeats else text

        item = get_field(element.field)
        if element.repeats:
            return markup.repeated(
                item, lambda entry: markup.element(name, render_content(entry))
            )
        if element.children:
            has_non_null_field = any_of(
                F.isnotnull(item[child.field]) for child in element.children
            )
            return F.when(
                has_non_null_field, markup.element(name, render_content(item))
            )
        return markup.element(name, render_content(item))

    return markup.concat_elements(*map(render_field, elements))
