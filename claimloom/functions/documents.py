"""Strict JSON and XML parsing with ``from_json`` and ``from_xml``.

Spark's parsers are permissive: they accept ``2025-9`` as a date, a number as a string and trailing text
after the document. ``with_parsed_document`` validates each document against a schema and produces either
a fully typed struct or null.

A schema is a dict of field schemas, a list containing the element schema, or a ``ScalarField``.
"""

import json
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalarField:
    """A scalar field parsed as ``raw_type``. ``convert`` casts ``$raw`` to the target type, or null on failure."""

    raw_type: str
    convert: str = "$raw"
    absent: str = "$raw IS NULL"
    required: bool = False


DocumentSchema = ScalarField | list["Layout"] | dict[str, "Layout"]

_DECIMAL = r"IF($raw RLIKE r'^[+-]?\d+(\.\d{1,2}0*)?\z', try_cast($raw AS DECIMAL(18,2)), NULL)"
_EMPTY_ELEMENT = "coalesce($raw, '') = ''"

JSON_INT = ScalarField("INT")
JSON_BOOLEAN = ScalarField("BOOLEAN")
JSON_TEXT = ScalarField(
    "VARIANT",
    "IF(schema_of_variant($raw) = 'STRING', CAST($raw AS STRING), NULL)",
    absent="($raw IS NULL OR is_variant_null($raw))",
)
JSON_OBJECT = replace(
    JSON_TEXT, convert="IF(schema_of_variant($raw) LIKE 'OBJECT%', to_json($raw), NULL)"
)
JSON_DATE = ScalarField(
    "STRING",
    r"IF($raw RLIKE r'^(?!0000)\d{4}-\d\d-\d\d\z', try_cast($raw AS DATE), NULL)",
)
JSON_DECIMAL = ScalarField("STRING", _DECIMAL)
JSON_DECIMAL_OR_NAN = ScalarField("STRING", f"IF($raw = 'NaN', 0, {_DECIMAL})")

XML_TEXT = ScalarField("STRING", "nullif($raw, '')", _EMPTY_ELEMENT)
XML_DATE = ScalarField(
    "STRING",
    r"IF($raw RLIKE r'^\d\d/\d\d/(?!0000)\d{4}\z', "
    "try_cast(array_join(reverse(split($raw, '/')), '-') AS DATE), NULL)",
    _EMPTY_ELEMENT,
)
XML_DECIMAL = ScalarField("STRING", _DECIMAL, _EMPTY_ELEMENT)

# Spark stores an element's undeclared children and text content in these fields. Used to detect non-empty elements.
_XML_EXTRA_FIELDS = {"xs_any": XML_TEXT, "_VALUE": XML_TEXT}

# Content allowed around the root element: whitespace, a declaration and comments.
_XML_MISC = r"\s*(<[?!][^>]*>\s*)*"

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}


def required(field: ScalarField) -> ScalarField:
    """Return a copy of the field marked as required, so that documents missing it fail validation."""
    return replace(field, required=True)


def with_parsed_document(
    df: DataFrame,
    text_col: str,
    schema: dict[str, DocumentSchema],
    output_col: str,
    xml_root: str | None = None,
) -> DataFrame:
    """Parse ``text_col`` as JSON, or as XML if ``xml_root`` is given, into the struct column ``output_col``.

    The struct is null if the text is malformed, a required field is missing or a value has the wrong type.
    """
    parse_schema = {**schema, "_corrupt": ScalarField("STRING")}
    if xml_root is None:
        parsed = F.from_json(text_col, _raw_type(parse_schema), _JSON_OPTIONS)
        is_single_doc = _is_single_json_value(text_col)
    else:
        parsed = F.from_xml(text_col, _raw_type(parse_schema), _XML_OPTIONS)
        is_single_doc = rf"{text_col} RLIKE r'(?s)^{_XML_MISC}<{xml_root}[\s>](?>.*?</{xml_root}\s*>){_XML_MISC}\z'"
    well_formed = (
        f"array(IF(_parsed._corrupt IS NULL AND {is_single_doc}, _parsed, NULL))"
    )
    validated = f"IF(raw IS NOT NULL AND {_matches_schema('raw', schema)}, {_convert_value('raw', schema)}, NULL)"
    # Explode a single-element array to block predicate pushdown, which would repeat the parse for each filter.
    document = f"explode(transform({well_formed}, raw -> {validated})) AS {output_col}"
    return df.withColumn("_parsed", parsed).selectExpr("* EXCEPT (_parsed)", document)


def json_contains(text_col: str, fragment: dict) -> Column:
    """Check whether the JSON object in ``text_col`` contains every value of ``fragment`` at the same path.

    Types must match, extra keys are ignored, and an array must contain all elements of the fragment's list.
    """
    parsed = F.from_json(text_col, _fragment_type(fragment), _JSON_OPTIONS)
    matches = F.exists(
        F.array(parsed), lambda document: _contains_fragment(document, fragment)
    )
    is_object = F.from_json(text_col, "_corrupt STRING", _JSON_OPTIONS)[
        "_corrupt"
    ].isNull()
    return matches & is_object & F.expr(_is_single_json_value(text_col))


def _is_single_json_value(text_col: str) -> str:
    """Check for one JSON value with no trailing content. The ``,0`` sentinel catches input closing the array early."""
    return f"json_array_length('[' || {text_col} || ']') = 1 AND json_array_length('[' || {text_col} || ',0]') = 2"


def _raw_type(schema: DocumentSchema) -> str:
    if isinstance(schema, dict):
        return f"STRUCT<{', '.join(f'{name}: {_raw_type(field)}' for name, field in schema.items())}>"
    if isinstance(schema, list):
        return f"ARRAY<{_raw_type(schema[0] | _XML_EXTRA_FIELDS if _is_xml_record(schema[0]) else schema[0])}>"
    return schema.raw_type


def _convert_value(raw: str, schema: DocumentSchema, depth: int = 0) -> str:
    """Convert a raw value to its target type. Null array elements are dropped and null arrays become empty."""
    if isinstance(schema, dict):
        fields = (
            f"{_convert_value(f'{raw}.{name}', field, depth)} AS {name}"
            for name, field in schema.items()
        )
        return f"struct({', '.join(fields)})"
    if isinstance(schema, list):
        entry = f"entry{depth}"
        non_null = f"filter({raw}, {entry} -> NOT {_is_absent(entry, schema[0])})"
        return f"coalesce(transform({non_null}, {entry} -> {_convert_value(entry, schema[0], depth + 1)}), array())"
    return schema.convert.replace("$raw", raw)


def _matches_schema(raw: str, schema: DocumentSchema, depth: int = 0) -> str:
    if isinstance(schema, dict):
        return " AND ".join(
            _matches_schema(f"{raw}.{name}", field, depth)
            for name, field in schema.items()
        )
    if isinstance(schema, list):
        entry = f"entry{depth}"
        is_valid = f"{_is_absent(entry, schema[0])} OR ({_matches_schema(entry, schema[0], depth + 1)})"
        return f"forall({raw}, {entry} -> {is_valid}) IS NOT FALSE"
    is_convertible = f"{schema.convert} IS NOT NULL"
    return (
        is_convertible if schema.required else f"({schema.absent} OR {is_convertible})"
    ).replace("$raw", raw)


def _is_absent(entry: str, schema: DocumentSchema) -> str:
    """Check whether an array entry should be skipped because it is a JSON null or an empty XML element."""
    if isinstance(schema, ScalarField):
        return f"({schema.absent})".replace("$raw", entry)
    if _is_xml_record(schema):
        return f"(coalesce({', '.join(f'{entry}.{name}' for name in schema | _XML_EXTRA_FIELDS)}) IS NULL)"
    return f"({entry} IS NULL)"


def _is_xml_record(schema: DocumentSchema) -> bool:
    fields = schema.values() if isinstance(schema, dict) else [None]
    return all(
        isinstance(field, ScalarField) and field.absent == _EMPTY_ELEMENT
        for field in fields
    )


def _fragment_type(fragment: object) -> str:
    if isinstance(fragment, dict):
        fields = (
            f"`{key.replace('`', '``')}`: {_fragment_type(value)}"
            for key, value in fragment.items()
        )
        return f"STRUCT<{', '.join(fields)}>"
    return "ARRAY<VARIANT>" if isinstance(fragment, list) else "VARIANT"


def _contains_fragment(value: Column, fragment: object) -> Column:
    if isinstance(fragment, dict):
        conditions = [
            _contains_fragment(value[key], expected)
            for key, expected in fragment.items()
        ]
    elif isinstance(fragment, list):
        entries = F.transform(value, lambda entry: F.to_json(entry))
        conditions = [
            F.array_contains(entries, _normalize_json(expected))
            for expected in fragment
        ]
    else:
        return F.to_json(value) == _normalize_json(fragment)
    return reduce(lambda left, right: left & right, conditions, value.isNotNull())


def _normalize_json(value: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(value))))
