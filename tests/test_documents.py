"""Test schemaless document queries using Python's JSON parser as the reference."""

import re
from collections import Counter, defaultdict

import pytest

from cubeloom.queries import cuboids, imports, selections
from tests import awkward_tables, plain_json
from tests.compare import assert_same_rows
from tests.plain_json import MISSING, at, kind

# Synthetic test data, including deliberately malformed lines.
LINES = [
    "{}",
    ' \t{"color" : "a" , "y" : 1}\r\n',
    '{"color":"a","color":"b","y":"x","y":2}',
    '{"features":{"Area":1,"Area":"2"},"features":{"Area":3}}',
    '{"features":{"Area":1},"features":null}',
    '{"Color":"a","Y":1,"features":{"area":1}}',
    r'{"color":"\u00e9\ud83d\ude00\n\"\\\/"}',
    '{"h":12,"y":1}',
    '{"h":"12","y":2}',
    '{"h":"012","y":".5"}',
    '{"h":12.0,"y":"5."}',
    '{"h":1.50,"y":1e2}',
    '{"h":1E+2,"y":-0.0}',
    '{"h":-0,"y":"\\t1"}',
    '{"h":-0}',
    '{"h":0,"y":"0x10"}',
    '{"h":-9223372036854775808,"y":"1d"}',
    '{"h":-9223372036854775808}',
    '{"h":9223372036854775808}',
    '{"h":1' + "0" * 60 + ',"y":1' + "0" * 60 + "}",
    '{"h":1e999,"y":0.' + "3" * 50 + "}",
    '{"color":{"b":1.10,"a":[1e0,"1:",":","",true,null,{"z":1,"z":-0}],"":{}}}',
    r'{"color":["a\"1.0\":","\\","7"],"note":"3.5 \" : 4"}',
    '{"color":true,"h":[],"y":null}',
    '{"a.b":1,"a":{"b":2},"":{"":3}}',
    '{"k 1":-5,"k2":{"3":[{"x":1}]}}',
    '{"a":' * 11 + "1" + "}" * 11,
    '{"color":"' + 'long \\" ' * 20_000 + '","h":0.10}',
    "{"
    + ",".join(f'"n{i}":{i}' for i in range(40))
    + ',"é":1,"😀":2,"color":"wide","y":3}',
    *[
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{",
        "{}}",
        "{} {}",
        "{},",
        "{}]",
        "{},{}",
        "{},1]",
    ],
    *[
        "{'y':1}",
        "{y:1}",
        '{"y":1,}',
        '{"y":01}',
        '{"y":+1}',
        '{"y":NaN}',
        '{"y":1.}',
        "{1:2}",
    ],
    *['{"a":"\t"}', r'{"a":"\x"}', "\ufeff{}", '{"a":1/**/}', '{"a":True}'],
]
DOCUMENTS = {
    i: x for i, x in enumerate(map(plain_json.document_of, LINES)) if x is not None
}


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory):
    rows = [{"line_id": i, "file_id": 0, "line": line} for i, line in enumerate(LINES)]
    return awkward_tables.write(
        tmp_path_factory.mktemp("lines"), {"shape_json_lines": rows}
    )


def test_cell_keys_preserve_source_value_formatting(spark, lines_dir):
    sums = defaultdict(float)
    for document in DOCUMENTS.values():
        if plain_json.fact(document) is not None:
            sums[plain_json.cell(document)] += plain_json.fact(document)
    expected = [
        (*cell, "".join(f"{x or ''}$" for x in cell), y) for cell, y in sums.items()
    ]
    assert_same_rows(cuboids.materialize_cuboid_from_json(spark, lines_dir), expected)


def test_every_line_is_loaded_malformed_or_mistyped(spark, lines_dir):
    def is_null_or_bigint(raw_value):
        if raw_value is None:
            return True
        return (
            re.fullmatch("-?[0-9]+", raw_value) and -(2**63) <= int(raw_value) < 2**63
        )

    def build_expected_row(document):
        if document is None:
            return "malformed", None, None, None, None
        (area, color, h), y = plain_json.cell(document), plain_json.fact(document)
        if (
            y is None
            or color != at(document, "color")
            or not (is_null_or_bigint(area) and is_null_or_bigint(h))
        ):
            return "mistyped", None, None, None, None
        return "loaded", color, area and int(area), h and int(h), y

    expected = [(i, *build_expected_row(DOCUMENTS.get(i))) for i in range(len(LINES))]
    assert_same_rows(imports.import_json_documents(spark, lines_dir), expected)


def test_nested_fields_are_profiled_recursively(spark, lines_dir):
    def iter_fields(obj, prefix):
        for name, value in obj.items():
            yield prefix + name, kind(value)
            if isinstance(value, dict):
                yield from iter_fields(value, f"{prefix}{name}.")

    counts = Counter(
        field for doc in DOCUMENTS.values() for field in set(iter_fields(doc, ""))
    )
    expected = [
        (*field, count, count / len(DOCUMENTS)) for field, count in counts.items()
    ]
    assert_same_rows(imports.profile_document_fields(spark, lines_dir), expected)


def test_filters_distinguish_missing_fields_from_nulls(spark, lines_dir):
    predicates = {
        "color_missing": lambda x: "color" not in x,
        "color_null": lambda x: at(x, "color", MISSING) is None,
        "area_is_text": lambda x: kind(at(x, "features.Area")) == "string",
        "fact_not_number": lambda x: "y" in x and kind(x["y"]) != "number",
    }
    expected = [
        (i, name)
        for i, x in DOCUMENTS.items()
        for name, predicate in predicates.items()
        if predicate(x)
    ]
    assert_same_rows(selections.filter_presence_and_type(spark, lines_dir), expected)
