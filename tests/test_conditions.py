"""Tests for parsing condition strings and evaluating them on documents and typed rows."""

import pytest
from pyspark.sql.functions import col, lit

from cubeloom.errors import ConditionError
from cubeloom.functions.predicates import negate
from cubeloom.plans.conditions import Condition
from cubeloom.sources.json_lines import DOCUMENT, read_documents
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import checkpoint

DOCUMENTS = {
    "missing": "{}",
    "null": '{"v": null}',
    "five": '{"v": 5}',
    "fraction": '{"v": 5.5}',
    "negative": '{"v": -3}',
    "huge": '{"v": 9007199254740993}',
    "text": '{"v": "5"}',
    "word": '{"v": "Éa\\nb"}',
    "true": '{"v": true}',
    "date": '{"v": {"$date": "2024-07-01T02:00:00+02:00"}}',
    "id": '{"v": {"$oid": "0123"}}',
    "empty": '{"v": []}',
    "list": '{"v": [1, 9, null]}',
    "nested": '{"v": [[5], 2]}',
    "object": '{"v": {"k": 1, "s": null}}',
    "objects": '{"v": [{"k": 1, "s": 10}, {"k": 2, "s": 90}, {"s": 0}]}',
}

DOCUMENT_CASES = {
    "{v: 5}": "five",
    "{v: 5.0, $comment: 'why'}": "five",
    "{v: '5'}": "text",
    "{v: true}": "true",
    "{v: null}": "missing null list",
    "{v: {$gte: null}}": "missing null list",
    "{v: 9007199254740992}": "",
    "{v: {$gt: 9007199254740992}}": "huge",
    "{v: {$gt: 2, $lt: 5.5}}": "five list",
    "{v: {$elemMatch: {$gt: 2, $lt: 5.5}}}": "",
    "{v: {$elemMatch: {$gt: 2}}}": "list",
    "{v: {$lt: 'z'}}": "text",
    "{v: {$date: '2024-07-01'}}": "date",
    "{v: {$type: 'date', $lt: {$date: '2024-07-01T00:00:01Z'}}}": "date",
    "{v: {$oid: '0123'}}": "id",
    "{v: []}": "empty",
    "{v: [5]}": "nested",
    "{v: [1, 9, null]}": "list",
    "{v: [9, 1, null]}": "",
    "{v: {k: 1, s: null}}": "object",
    "{v: {k: 1, other: null}}": "",
    "{v: {s: 0}}": "objects",
    "{v: {$in: [9, '5', []]}}": "list text empty",
    "{v: {$exists: false}}": "missing",
    "{v: {$exists: 0}}": "missing",
    "{v: {$type: 'null'}}": "null list",
    "{v: {$type: ['double', 'long', 8]}}": "fraction huge true",
    "{v: {$type: 'array'}}": "empty list nested objects",
    "{v: {$size: 3}}": "list objects",
    "{v: {$all: [9, 1]}}": "list",
    "{v: {$all: []}}": "",
    "{v: {$all: [{$elemMatch: {k: 1}}, {$elemMatch: {s: 0}}]}}": "objects",
    "{v: {$regex: '^éa$', $options: 'im'}}": "word",
    "{v: {$regex: '5'}}": "text",
    "{v: {$mod: [4, 1]}}": "five fraction huge list",
    "{v: {$mod: [4, -3]}}": "negative",
    "{v: {$bitsAllSet: 5}}": "five negative",
    "{v: {$bitsAnySet: [200]}}": "negative",
    "{v: {$bitsAllClear: [0]}}": "nested",
    "{v: {$bitsAnyClear: 5}}": "huge list nested",
    "{'v.k': 1}": "object objects",
    "{'v.k': 1, 'v.s': 90}": "objects",
    "{v: {$elemMatch: {k: 1, s: 90}}}": "",
    "{v: {$elemMatch: {$or: [{k: 7}, {s: 90}]}}}": "objects",
    "{'v.1': 9}": "list",
    "{'v.1.k': 2}": "objects",
    "{'v.k': null, v: {$type: 'array'}}": "objects",
    "{$or: [{v: 5}, {$and: [{v: 1}, {v: 9}]}]}": "five list",
    "{v: {$type: 'number', $not: {$gt: 0}}}": "negative",
    "{v: {$ne: 9, $size: 3}}": "objects",
    "{$nor: [{v: {$nin: [null]}}]}": "missing null list",
}

ROW_CASES = {
    "{}": [1, 2, 3],
    "{n: {$gt: 4.5, $lt: 1e30}}": [1],
    "{n: {$ne: '5'}}": [1, 2, 3],
    "{x: {$gt: 0}}": [1],
    "{s: 'it\\'s \"so\"'}": [1],
    "{'m.k': 7}": [1],
    "{'r.k': {$in: [2, 3]}}": [1],
    "{r: {$size: 0}}": [2],
    "{'r.1.k': 2}": [1],
    "{'m.other': null}": [1, 2, 3],
    "{n: {$lte: null}}": [],
}


@pytest.fixture(scope="module")
def documents(spark):
    lines_df = create_local_dataframe(
        spark, list(DOCUMENTS.items()), "name string, line string"
    )
    return checkpoint(read_documents(lines_df))


@pytest.mark.parametrize("text", DOCUMENT_CASES)
def test_condition_matches_expected_documents(documents, text):
    matched_df = documents.where(Condition.parse(text).on_documents(col(DOCUMENT)))
    assert {row.name for row in matched_df.select("name").collect()} == set(
        DOCUMENT_CASES[text].split()
    )


@pytest.mark.parametrize("text", ROW_CASES)
def test_condition_and_negation_are_complementary_on_typed_rows(spark, text):
    df = create_local_dataframe(
        spark,
        [
            (1, 5, 0.5, 'it\'s "so"', [("k", 7)], [{"k": 1}, {"k": 2}]),
            (2, 4, float("nan"), "", [], []),
            (3, None, None, None, None, None),
        ],
        "id int, n int, x double, s string, m map<string, int>, r array<struct<k: int>>",
    )
    predicate = Condition.parse(text).on_rows(df.schema)
    assert [row.id for row in df.where(predicate).collect()] == ROW_CASES[text]
    assert df.where(negate(predicate)).count() == 3 - len(ROW_CASES[text])


@pytest.mark.parametrize(
    "text",
    [
        *[
            None,
            "",
            "[]",
            "{v: 1",
            "{v: blue}",
            "{v: NaN}",
            "{v: 1} x",
            "{$where: 'true'}",
        ],
        *[
            "{$or: []}",
            "{$or: {}}",
            "{$or: [1]}",
            "{v: {$about: 1}}",
            "{v: {$gt: 1, k: 2}}",
        ],
        *[
            "{v: {$in: 1}}",
            "{v: {$lt: []}}",
            "{v: {$mod: [0, 1]}}",
            "{v: {$size: 1.5}}",
        ],
        *["{v: {$type: 'shape'}}", "{v: {$not: 1}}", "{v: {$bitsAllSet: -1}}"],
        *[
            "{v: {$regex: '('}}",
            "{v: {$regex: 'a', $options: 'q'}}",
            "{v: {$options: 'i'}}",
        ],
        *["{v: {$elemMatch: {$about: 1}}}", "{v: {$date: 'soon'}}", r"{v: '\ud800'}"],
        "{v: " + "[" * 200 + "]" * 200 + "}",
    ],
    ids=lambda text: str(text)[:40],
)
def test_rejects_malformed_conditions(spark, text):
    with pytest.raises(ConditionError):
        Condition.parse(text).on_documents(col(DOCUMENT))
    with pytest.raises(ConditionError):
        Condition.parse(text).on_rows(spark.range(0).toDF("v").schema)


@pytest.mark.parametrize(
    "text", ["{ID: 1}", "{$or: [{other: null}]}", "{'id.k': {$exists: 0}}"]
)
def test_rejects_fields_missing_from_row_schema(spark, text):
    with pytest.raises(ConditionError, match="unknown field"):
        Condition.parse(text).on_rows(spark.range(0).schema)


def test_date_comparison_is_consistent_across_temporal_types_and_time_zones(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    types = ["date", "timestamp_ntz", "timestamp_ltz", "string"]
    df = spark.range(1).select(
        *[lit("2024-07-01T00:00:00Z").cast(x).alias(x) for x in types]
    )
    conditions = [
        Condition.parse(f"{{{x}: {{$date: '2024-06-30T20:00-04:00'}}}}") for x in types
    ]
    matches = df.select(
        *[condition.on_rows(df.schema) for condition in conditions]
    ).first()
    assert list(map(bool, matches)) == [True, True, True, False]
