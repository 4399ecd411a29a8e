"""Parse the constraints of flat INTERLIS table models into ``value_models`` rows.

This is not a full INTERLIS parser. It only supports the declarations used in single-table models::

    name : MANDATORY TEXT*100;
    share : 0.0 .. 100.0;
    day : INTERLIS.XMLDate;
    UNIQUE NameAndDay: name, day;
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule
from gazette.functions.text import WHITE_SPACE

MODEL_FILE_PATTERN = r"(?i)\.ili\z"

_UNIQUE_PATTERN = r"\bUNIQUE\s++(?:\w++\s*+:)?([^;]*+);"
_ATTRIBUTE_PATTERN = r"(\w++)\s*+:\s*+(MANDATORY\s++)?([^;]*+);"
_TEXT_PATTERN = r"\ATEXT\b\s*+(?:\*\s*+([0-9]++))?"
_RANGE_PATTERN = (
    r"\A([-+]?[0-9]++(?:\.[0-9]++)?)\s*+\.\.\s*+([-+]?[0-9]++(?:\.[0-9]++)?)"
)
_DATE_PATTERN = r"\bXMLDate\b"

# After replacement, a string literal is reduced to two quotes and an unterminated comment to a slash.
_STRING_OR_COMMENT_PATTERN = r'(?s)(")[^"]*+"|/\*.*?\*/|(/)\*.*+|!![^\r\n]*+'
_NAME_PATTERN = "[A-Za-z][A-Za-z0-9_]*+"
_TOKEN_PATTERN = rf'{_NAME_PATTERN}|-?[0-9]++(?:\.[0-9]++)?+|""|\.\.|[^{WHITE_SPACE}]'

# Match a whole model file after it has been normalized to tokens separated by single spaces.
_RANGE_BOUND_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_DOMAIN_PATTERN = rf"(?:TEXT(?: \* [0-9]{{1,9}})?|{_RANGE_BOUND_PATTERN} \.\. {_RANGE_BOUND_PATTERN}|INTERLIS \. XMLDate)"
_MODEL_PATTERN = (
    rf'\AINTERLIS 2\.4 ; MODEL ({_NAME_PATTERN}) \( {_NAME_PATTERN} \) AT "" VERSION "" = '
    rf"TOPIC ({_NAME_PATTERN}) = (?:OID AS INTERLIS \. ANYOID ; )?"
    rf"CLASS ({_NAME_PATTERN}) = ((?:{_NAME_PATTERN} : (?:MANDATORY )?{_DOMAIN_PATTERN} ; )++)END \3 ; "
    rf"(?:CONSTRAINTS OF \1 \. \2 \. \3 = ((?:UNIQUE (?:{_NAME_PATTERN} : )?{_NAME_PATTERN}(?: , {_NAME_PATTERN})*+ ; )*+)END ; )?"
    rf"END \2 ; END \1 \.\z"
)
_MODEL_GROUP, _FIELDS_GROUP, _KEYS_GROUP = 1, 4, 5


def _parse_field_rule(declaration: Column) -> Column:
    name, mandatory, domain = (
        F.regexp_extract(declaration, _ATTRIBUTE_PATTERN, group) for group in (1, 2, 3)
    )
    kind_conditions = {
        "text": domain.rlike(_TEXT_PATTERN),
        "number": domain.rlike(_RANGE_PATTERN),
        "date": domain.rlike(_DATE_PATTERN),
    }
    return F.struct(
        name.alias("name"),
        first_violated_rule(kind_conditions).alias("value_kind"),
        (mandatory != "").alias("mandatory"),
        F.regexp_extract(domain, _RANGE_PATTERN, 1)
        .try_cast("decimal(18,2)")
        .alias("min_value"),
        F.regexp_extract(domain, _RANGE_PATTERN, 2)
        .try_cast("decimal(18,2)")
        .alias("max_value"),
        F.regexp_extract(domain, _TEXT_PATTERN, 1).try_cast("int").alias("max_length"),
    )


def _parse_constraints(fields: Column, keys: Column) -> list[Column]:
    """Parse field and key declarations into ``field_rules`` and ``unique_keys``."""
    key_lists = F.regexp_extract_all(keys, F.lit(_UNIQUE_PATTERN), 1)
    return [
        F.transform(
            F.regexp_extract_all(fields, F.lit(_ATTRIBUTE_PATTERN), 0),
            _parse_field_rule,
        ).alias("field_rules"),
        F.transform(
            key_lists, lambda names: F.regexp_extract_all(names, F.lit(r"\w++"), 0)
        ).alias("unique_keys"),
    ]


def parse_model_files(files: DataFrame) -> DataFrame:
    """Parse each model file. The model name is null unless the entire file is exactly one single-table model."""
    stripped_text = F.regexp_replace(
        F.col("file_text").cast("string"), _STRING_OR_COMMENT_PATTERN, " $1$1$2 "
    )
    normalized_text = F.array_join(
        F.regexp_extract_all(stripped_text, F.lit(_TOKEN_PATTERN), 0), " "
    )
    model_files = files.filter(F.col("file_path").rlike(MODEL_FILE_PATTERN)).withColumn(
        "text", normalized_text
    )
    model, fields, keys = (
        F.regexp_extract("text", _MODEL_PATTERN, group)
        for group in (_MODEL_GROUP, _FIELDS_GROUP, _KEYS_GROUP)
    )
    return model_files.select(
        "file_path",
        F.nullif(model, F.lit("")).alias("model"),
        *_parse_constraints(fields, keys),
    )
