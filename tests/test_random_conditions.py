"""Check that random conditions select the same records in Spark as in plain Python."""

import json
import random

from pyspark.sql.functions import col

from cubeloom.plans.conditions import Condition
from cubeloom.queries.tables import read_table
from cubeloom.sources.json_lines import DOCUMENT, read_documents
from cubeloom.sources.literal import create_local_dataframe
from tests import plain_json
from tests.compare import fetch_records

SCALARS = [None, True, 0, 1, 9, 8.5, 40, -3, 2**63, "9", "", "blue", "écru"]


def random_conditions(rng, paths, count):
    def random_comparison():
        op = rng.choice(["$lt", "$lte", "$gt", "$gte", "$ne", "$in", "$nin"])
        return op, (
            rng.sample(SCALARS, 3) if op.endswith("in") else rng.choice(SCALARS[1:])
        )

    def random_clause():
        if rng.random() < 0.15:
            return "$or", [
                dict([random_clause()]),
                dict([random_clause(), random_clause()]),
            ]
        comparisons = dict(random_comparison() for _ in range(rng.choice([1, 1, 2])))
        return rng.choice(paths), rng.choice(
            [rng.choice(SCALARS), comparisons, comparisons]
        )

    return [Condition.parse(json.dumps(dict([random_clause()]))) for _ in range(count)]


def assert_same_selections(df, key_column, predicates, conditions, records_by_id):
    matches_by_id = {
        row[0]: row[1:] for row in df.select(key_column, *predicates).collect()
    }
    for index, condition in enumerate(conditions):
        expected = {
            i
            for i, row in records_by_id.items()
            if plain_json.matches_condition(row, condition.entries)
        }
        assert {
            i for i in records_by_id if matches_by_id[i][index]
        } == expected, condition


def test_conditions_match_python_on_typed_rows(spark, awkward_dir):
    shapes_df = read_table(spark, awkward_dir, "shape_results")
    paths = ["color", "h", "features.area", "origin.method", "tags", "reviews.score"]
    conditions = random_conditions(random.Random(1), paths, 120)
    records_by_id = {
        row["result_id"]: row
        for row in fetch_records("FROM shape_results", awkward_dir)
    }
    predicates = [condition.on_rows(shapes_df.schema) for condition in conditions]
    assert_same_selections(
        shapes_df, "result_id", predicates, conditions, records_by_id
    )


def test_conditions_match_python_on_schemaless_documents(spark):
    rng = random.Random(2)

    def random_value(depth):
        value_type = rng.choice(["scalar", "array", "object"]) if depth else "scalar"
        if value_type == "array":
            return [random_value(depth - 1) for _ in range(rng.randrange(3))]
        return (
            random_document(depth - 1)
            if value_type == "object"
            else rng.choice(SCALARS)
        )

    def random_document(depth):
        return {name: random_value(depth) for name in "ab" if rng.random() < 0.8}

    lines = [(i, json.dumps(random_document(4))) for i in range(300)]
    conditions = random_conditions(rng, ["a", "b", "a.b", "a.a.b"], 40)
    parsed_df = read_documents(
        create_local_dataframe(spark, lines, "line_id int, line string")
    )
    records_by_id = {i: plain_json.document_of(line) for i, line in lines}
    predicates = [condition.on_documents(col(DOCUMENT)) for condition in conditions]
    assert_same_selections(parsed_df, "line_id", predicates, conditions, records_by_id)
