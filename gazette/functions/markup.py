"""Build XML with string column expressions.

``to_xml`` fails on control characters and drops null array elements. These builders preserve all text and
omit only the elements whose content is null.
"""

import re
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazette.functions.text import ColumnOrName, replace_each

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Parsers normalise a literal CR in text, and all literal whitespace in attributes.
# Escaping line feeds also keeps each element on one line.
TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}
ATTRIBUTE_ESCAPES = TEXT_ESCAPES | {'"': "&quot;", "\t": "&#9;"}

# Characters that are invalid in XML 1.0, even as character references.
INVALID_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Processing instruction holding an invalid character's code point. Our reader decodes it; other parsers skip it.
CHARACTER_INSTRUCTION = "<?char %d?>"


def escape(text: ColumnOrName) -> Column:
    return replace_each(text, TEXT_ESCAPES)


def element(
    name: str,
    content: Column | None = None,
    attributes: dict[str, Column | str] | None = None,
) -> Column:
    """Wrap already escaped content in an XML element; null if the content or any attribute is null.

    Attribute values passed as plain strings are treated as constants and are not escaped.
    """
    parts, open_tag = [], f"<{name}"
    for key, value in (attributes or {}).items():
        if isinstance(value, str):
            open_tag += f' {key}="{value}"'
        else:
            parts += [
                F.lit(f'{open_tag} {key}="'),
                replace_each(value, ATTRIBUTE_ESCAPES),
            ]
            open_tag = '"'
    if content is None:
        return F.concat(*parts, F.lit(f"{open_tag}/>"))
    return F.concat(*parts, F.lit(f"{open_tag}>"), content, F.lit(f"</{name}>"))


def concat_elements(*elements: ColumnOrName) -> Column:
    """Concatenate XML elements, skipping nulls."""
    return F.concat_ws("", *elements)


def repeated(values: ColumnOrName, render: Callable[[Column], Column]) -> Column:
    """Render one XML element per array value and concatenate them in order."""
    return concat_elements(F.transform(values, render))


def encode_xml(markup: str) -> bytes:
    """Encode markup as UTF-8, escaping invalid XML characters so that the output is well-formed.

    In text, such characters become processing instructions. In attributes, which hold URIs, they are percent-encoded.
    """
    if INVALID_XML_CHARS.search(markup):
        markup = re.sub(
            "<[^>]*>",
            lambda tag: INVALID_XML_CHARS.sub(lambda match: quote(match[0]), tag[0]),
            markup,
        )
        markup = INVALID_XML_CHARS.sub(
            lambda match: CHARACTER_INSTRUCTION % ord(match[0]), markup
        )
    return markup.encode()
