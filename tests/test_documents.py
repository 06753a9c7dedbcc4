"""Test strict JSON and XML parsing. The invalid documents are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa

from claimloom.functions import documents
from claimloom.functions.documents import json_contains, required, with_parsed_document
from claimloom.functions.text import is_base64, url_host
from tests.support.tables import collect_rows

_JSON_LAYOUT = {
    "count": required(documents.JSON_INT),
    "note": documents.JSON_TEXT,
    "day": documents.JSON_DATE,
    "parts": [
        {
            "price": required(documents.JSON_DECIMAL),
            "asked": documents.JSON_DECIMAL_OR_NAN,
        }
    ],
}
_XML_LAYOUT = {
    "Code": required(documents.XML_TEXT),
    "Day": documents.XML_DATE,
    "Parts": {"Part": [{"Price": required(documents.XML_DECIMAL)}]},
}


def make_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": list(texts)}))


def read(spark, texts, layout, root_tag=None) -> dict:
    parsed = with_parsed_document(
        make_text_df(spark, texts), "text", layout, "body", root_tag
    ).collect()
    return {row.text: row.asDict(recursive=True)["body"] for row in parsed}


def test_parses_valid_json(spark):
    minimal_doc = {"count": 1, "note": None, "day": None, "parts": []}
    expected = {
        ' {"count": 1, "note": null, "other": [{}]} ': minimal_doc,
        '{"count": 0, "count": 1, "note": "caf\\u00e9", "day": "2024-02-29"}': minimal_doc
        | {"note": "café", "day": date(2024, 2, 29)},
        '{"count": 1, "parts": [null, {"price": "2.50", "asked": "NaN"}]}': minimal_doc
        | {"parts": [{"price": Decimal("2.5"), "asked": 0}]},
    }
    assert read(spark, expected, _JSON_LAYOUT) == expected


def test_invalid_json_parses_to_null(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        "{}",
        '[{"count": 1}]',
        '{"count": 1',
        '{"count": 1} x',
        "{'count': 1}",
    ]
    trailing_data = [
        '{"count": 1}{"count": 2}',
        '{"count": 1},{"count": 2}',
        '{"count": 1}]}',
    ]
    trailing_data += [
        '{"count": 1}],"complete":true} x',
        '{"count": 1}],"other":[1',
        '{"count": 1}]',
        '{"count": 1},0] x',
    ]
    wrong_types = [
        f'{{"count": {value}}}'
        for value in ("null", '"1"', "1.5", "99999999999", "true")
    ]
    invalid_fields = [
        *(f'"note": {value}' for value in ("5", "{}", "false")),
        *(
            f'"day": "{value}"'
            for value in ("2025-02-30", "2025-2-3", "2025-02-03T00", "")
        ),
        *(f'"parts": {value}' for value in ("[{}]", "[1]", '{"price": "1"}')),
        *(
            f'"parts": [{{"price": "{value}"}}]'
            for value in ("NaN", "1e3", "1.005", " 1", "1" * 17)
        ),
    ]
    invalid_docs = [
        *malformed,
        *trailing_data,
        *wrong_types,
        *(f'{{"count": 1, {field}}}' for field in invalid_fields),
    ]
    assert read(spark, invalid_docs, _JSON_LAYOUT) == dict.fromkeys(invalid_docs)


def test_parses_valid_xml(spark):
    minimal_doc = {"Code": "a", "Day": None, "Parts": {"Part": []}}
    expected = {
        "<Doc><Code> a&amp;&lt;b </Code><Day/><Other>1</Other></Doc>": minimal_doc
        | {"Code": " a&<b "},
        '<?xml version="1.0"?>\n<Doc>\n <Code>a</Code>\n <Day>09/01/2020</Day>\n <Parts/>\n</Doc>\n': minimal_doc
        | {"Day": date(2020, 1, 9)},
        "<Doc><Code>a</Code><Parts><Part/><Part><Price>3</Price></Part></Parts></Doc>": minimal_doc
        | {"Parts": {"Part": [{"Price": 3}]}},
        "<Doc><Code>a</Code><Parts><Part></Part>"
        "<Part>\n<A><B>1</B></A><Price>4</Price><C/><C>2</C></Part></Parts></Doc>": minimal_doc
        | {"Parts": {"Part": [{"Price": 4}]}},
    }
    assert read(spark, expected, _XML_LAYOUT, "Doc") == expected


def test_invalid_xml_parses_to_null(spark):
    invalid_docs = [
        None,
        "",
        "<Doc><Code>a</Code>",
        "<Other><Code>a</Code></Other>",
        "<Doc><Code>a</Code></Doc>x",
        "<Doc><Code>a & b</Code></Doc>",
        "<Doc><Code></Code></Doc>",
        "<Doc><Code>a</Code></Doc>" * 2,
        "<Doc><Code>a</Code><Day>31/02/2025</Day></Doc>",
        "<Doc><Code>a</Code><Parts><Part><Price>n/a</Price></Part></Parts></Doc>",
        "<Doc><Code>a</Code><Parts><Part><Other>1</Other></Part></Parts></Doc>",
        "<Doc><Code>a</Code><Parts><Part>text</Part></Parts></Doc>",
        '<!DOCTYPE Doc [<!ENTITY e SYSTEM "file:///no/such/file">]><Doc><Code>&e;</Code></Doc>',
    ]
    assert read(spark, invalid_docs, _XML_LAYOUT, "Doc") == dict.fromkeys(invalid_docs)


def test_json_containment(spark):
    matching = [
        '{"a": {"b": true}, "tags": ["x", 1]}',
        '{"tags": [1.0, "y", "\\u0078"], "z": 0, "a": {"b": true}}',
    ]
    non_matching = [
        None,
        "{",
        "[]",
        f"[{matching[0]}]",
        f"{matching[0]} x",
        f'{matching[0]}],"complete":true}} x',
        '{"a": {"b": "true"}, "tags": ["x", 1]}',
        '{"a.b": true, "tags": ["x", 1]}',
        '{"a": {"b": true}, "tags": ["X", 1]}',
        '{"a": [{"b": true}], "tags": ["x", 1]}',
    ]
    matched_df = make_text_df(spark, matching + non_matching).where(
        json_contains("text", {"a": {"b": True}, "tags": ["x", 1]})
    )
    assert sorted(row["text"] for row in collect_rows(matched_df)) == sorted(matching)


def test_url_host_extraction(spark):
    expected = {
        "https://Docs.Scheme.example:8443/a b": "docs.scheme.example",
        "https://scheme.example@other.invalid/": "other.invalid",
        "https://other.invalid\\@scheme.example/": "other.invalid",
        "https://other.invalid?x=@scheme.example": "other.invalid",
        "scheme.example/page": None,
        "file:///scheme.example": None,
    }
    assert (
        dict(
            make_text_df(spark, expected).selectExpr("text", url_host("text")).collect()
        )
        == expected
    )


def test_base64_validation(spark):
    expected = dict.fromkeys(["", "QQ==", "QUI=", "QUJD" * 50_000], True)
    expected |= dict.fromkeys(["QQ", "Q===", "QQ==QUJD", "QUJ\n", "QU-_"], False)
    assert (
        dict(
            make_text_df(spark, expected)
            .selectExpr("text", is_base64("text"))
            .collect()
        )
        == expected
    )
