"""Edge-case test tables. All values, including the malformed lines, are synthetic."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeloom.queries.tables import SALE_FIELDS, SCHEMAS

NAN, INF = float("nan"), float("inf")

NON_NULLABLE_COLUMNS = {
    *["result_id", "sale_id", "line_id", "file_id", "edit_id", "cell_id", "cube_id"],
    *["condition_id", "line", "op", "loaded_at", "edited_at", "sent_at", "stored_at"],
}

SALE_VALUES = {
    "street": [
        None,
        "",
        "1 Elm Ct",
        "7 ASH CIR, UNIT 3",
        "2 OAK CT\n",
        '"The" 4\r\nRd',
        " 5 \\ ",
    ],
    "city": [
        *[None, "", *["HOT"] * 5, "hot", "HOT ", "A$B", "A", "B-C", "C"],
        *["é", "e\N{COMBINING ACUTE ACCENT}", "😀"],
    ],
    "zip": [None, "", "01", "1", "2", "3"],
    "state": [None, "QV", "qv", "XA", "ZZ", "ZZ"],
    "beds": [None, -1, 0, 2, 3, 3, 10],
    "baths": [None, 1, 2],
    "sq__ft": [None, 0, 800, 800, 1200, 2**31 - 1],
    "type": [
        None,
        "",
        "House",
        "House",
        "House",
        "Apartment",
        "B$House",
        "House-B",
        "a,b",
    ],
    "sale_date": [
        None,
        "2023-03-05",
        "Thu Feb 30 00:00:00 EST 2023",
        "Thu Feb 29 23:59:59 PST 2024",
        "Sat Jan 01 00:00:00 EST 2022",
        "Sun Mar 05 00:00:00 EST 2023",
        "Sun Mar 05 00:00:00 EST 2023\n",
        "Tue Aug 01 00:00:00 EDT 2023",
        "Tue Dec 31 00:00:00 EST 2024",
        "Wed Jan 01 00:00:00 EST 2025",
        "Mon Oct 10 00:00:00 GMT 1582",
        "Mon Abc 10 00:00:00 GMT 2023",
    ],
    "price": [None, 0, 0, -5, 1, 100, 150_000, 150_000, 320_000, 2**31 - 1, -(2**31)],
    "latitude": [None, NAN, 0.0, -0.0, 33.0, 35.5, 40.0],
    "longitude": [None, NAN, -110.0, -100.0, -92.0],
}

SHAPE_VALUES = {
    "image_id": [None, 1, 1, 1, -2],
    "color": [
        None,
        "",
        *["blue"] * 4,
        "Blue",
        "blue ",
        "red",
        "a$b",
        "grey",
        "green",
        "écru",
    ],
    "x": [
        None,
        NAN,
        -300.0,
        -0.5,
        -0.0,
        0.0,
        255.9,
        256.0,
        600.0,
        16383.0,
        16384.0,
        1e9,
        2e9,
    ],
    "y": [None, -256.0, -0.0, 0.0, 1.5, 2.25, 300.0, 16384.0] * 12 + [NAN, INF, -INF],
    "w": [None, 0, 7, 10, 31],
    "h": [None, -3, 0, 1, 9, 9, 13, 30],
    "origin": [
        None,
        {"method": None, "revision": None},
        {"method": "contour", "revision": 1},
        {"method": 'é "x"\\\n', "revision": 2},
    ],
    "flags": [None, -1, 0, 2, 5, 7],
    "tags": [
        None,
        [],
        [None],
        ["dense", "round"],
        ["round", None, "dense"],
        ["é", "é", ""],
    ],
    "reviews": [
        None,
        [],
        [None, {"kind": "manual", "score": 80}],
        [{"kind": "manual", "score": None}, {"kind": "auto", "score": 99}],
        [{"kind": "audit", "score": 3}],
    ],
}
FEATURE_VALUES = {
    "area": [None, -7, 0, 40, 40, 40, 59, 99, 100, 300, 70_000, 2**40],
    "elongation": [None, NAN, 1.0, 2.5],
    "intensity": [INF, 9.0, 80.0],
}

# The second timestamp falls in the US daylight saving time gap.
TIMESTAMPS = [
    datetime.datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime.datetime(2024, 3, 10, 2, 30),
    datetime.datetime(2024, 3, 11, 2, 30),
    datetime.datetime(2024, 3, 11, 2, 30, 0, 1),
    datetime.datetime(2024, 7, 1),
    datetime.datetime(2025, 1, 15, 12),
]

CSV_LINES = [
    ",".join(SALE_FIELDS),
    "",
    ",,,,,,,,,,,",
    '"","","","","","","","","","","",""',
    "1 A St, HOT ,01,QV,+2,01,800,House,pending,-5,1e1,-.5",
    '"2 ""B"", Rd","A\nB",2,QV,"3",1,900,House,,2147483647,35.,-100',
    "3 C St,HOT,2,QV,3,1,900,House,,2147483648,35,-100",
    "3 C St,HOT,2,QV,3,1,900,House,,12.50,35,-100",
    "3 C St,HOT,2,QV, 3,1,900,House,,12,35,-100",
    "3 C St,HOT,2,QV,3,1,900,House,,12,NaN,-100",
    "3 C St,HOT,2,QV,3,1,900,House,,12,1e999,-100",
    "3 C St,HOT,2,QV,3,1,900,House,,12,35,-100,",
    '3 "C" St,HOT,2,QV,3,1,900,House,,12,35,-100',
    '"3 C St,HOT,2,QV,3,1,900,House,,12,35,-100',
    "3 C St,HOT,2,,3,1,900,House,,12,35,-100",
]

JSON_VALUES = {
    "color": [
        None,
        "red",
        "blue",
        "",
        "é",
        3,
        True,
        ["red", "blue"],
        {"z": 1, "a": [None]},
    ],
    "h": [None, 9, "9", 0, -7, "-7", "+7", 7.5, "tall", False, 2**63, [9, 30]],
    "y": [None, 1.5, 2, " 3.5 ", "+4e1", "", "1,5", "NaN", True, [1]],
    "features": [
        None,
        "pending",
        [],
        {},
        {"Area": 12},
        {"Area": "12", "a": {"b": 1}},
        {"area": 5},
    ],
}

PAIR_LINES = [
    *[
        "a,1",
        ",+007",
        "a,-2147483648",
        "a,2147483647,x",
        "a,2147483647",
        "a,2147483648",
    ],
    *["", "a", "a,", "a,null", "a, 1", "a,1\n", "a,12.0", '"a,b",3', "a,٣"],
]

STORED_KEYS = [
    None,
    "",
    "$$",
    "HOT$House$",
    "HOT$$",
    "$House$",
    "HOT*House*",
    "A$B$House$",
    "a$b",
]


def definition_xml(
    dimensions: list[tuple[str, str]], fact: str, measure: str = "sum"
) -> str:
    """Build cube definition XML from (display name, column path) dimension pairs."""
    dimensions_xml = "".join(
        f"<dimension><name>{name}</name><columnname>{path}</columnname></dimension>"
        for name, path in dimensions
    )
    return (
        f"<cube>{dimensions_xml}<fact>{fact}</fact><measure>{measure}</measure></cube>"
    )


DEFINITIONS = [
    ("home_sales", definition_xml([("Town", "city"), ("Town", "type")], "price")),
    ("home_sales", definition_xml([("Kind", "type"), ("Town", "city")], "latitude")),
    (
        "home_sales",
        definition_xml([("A", "beds"), ("B", "zip"), ("C &amp; D", "beds")], "beds"),
    ),
    ("shape_results", definition_xml([], "features.area")),
    ("shape_results", definition_xml([("", "origin.method")], "y")),
    ("home_sales", definition_xml([("Town", "City")], "price")),
    ("home_sales", definition_xml([("North", "latitude")], "price")),
    ("home_sales", definition_xml([], "zip")),
    ("home_sales", definition_xml([], "price", "max")),
    ("shape_results", definition_xml([("Tags", "tags")], "y")),
    (None, definition_xml([], "price")),
    ("home_sales", "<cube><fact>price</fact>"),
    ("home_sales", None),
]

CONDITIONS = [
    "{}",
    "{color: 'blue', h: {$gte: 8.5, $lt: 1e30}}",
    "{h: {$ne: '9'}, color: {$gt: 'blue'}}",
    "{h: {$in: [9.0, null, 'x', true]}}",
    "{color: {$nin: []}, w: {$lte: null}}",
    "{$or: [{color: null}, {$or: [{'features.area': {$lt: -0.5}}]}]}",
    "{y: 1.5}",
    "{Color: 'blue'}",
    "{h: {$in: 9}}",
    "{color: ['red', 'blue']}",
    "{$and: [{}]}",
    "[]",
    None,
]


def build(seed: int = 1, num_rows: int = 400) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_row(values: dict[str, list]) -> dict:
        return {name: rng.choice(choices) for name, choices in values.items()}

    def add_duplicates(rows: list[dict], id_col: str) -> list[dict]:
        rows = rows + rng.choices(rows[:10], k=num_rows // 5)
        ids = rng.sample(range(-num_rows, num_rows), len(rows))
        return [
            {**row, id_col: i, "loaded_at": rng.choice(TIMESTAMPS)}
            for i, row in zip(ids, rows)
        ]

    def make_shape() -> dict:
        features = rng.choice([None, *[sample_row(FEATURE_VALUES)] * 9])
        return {
            **sample_row({**SHAPE_VALUES, "measured_at": [None, *TIMESTAMPS]}),
            "features": features,
        }

    def make_edit(edit_id: int) -> dict:
        operations = ["insert", "update", "update", "delete", "noop", "UPDATE"]
        edit_values = {
            "sale_id": [0] * 40 + [*range(-40, 40)],
            "op": operations,
            "sent_at": TIMESTAMPS,
        }
        return {
            **sample_row({**SALE_VALUES, **edit_values}),
            "edit_id": edit_id,
            "edited_at": TIMESTAMPS[0],
        }

    def make_document() -> str:
        fields = rng.sample(
            list(sample_row(JSON_VALUES).items()), rng.choice([0, 2, 3, 4, 4])
        )
        return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)

    def make_stored_cell(cell_id: int) -> dict:
        values = {
            "dimensions": STORED_KEYS,
            "fact_value": [None, NAN, 1.0, 2.0, 3.0, -4.5],
        }
        return {**sample_row({**values, "stored_at": TIMESTAMPS}), "cell_id": cell_id}

    def make_line_rows(lines: list[str]) -> list[dict]:
        return [
            {"line_id": i, "file_id": i // 7, "line": line}
            for i, line in enumerate(lines)
        ]

    edits = [make_edit(edit_id) for edit_id in range(-50, num_rows // 3)]
    invalid_documents = [
        "",
        "null",
        '[{"y": 1}]',
        '{"y": 1',
        '{"y": 1} x',
        '{"y": 1}{"y": 2}',
    ]
    tables = {
        "home_sales": add_duplicates(
            [sample_row(SALE_VALUES) for _ in range(num_rows)], "sale_id"
        ),
        "shape_results": add_duplicates(
            [make_shape() for _ in range(num_rows)], "result_id"
        ),
        "home_sale_edits": edits + rng.choices(edits, k=20),
        "stored_cells": [make_stored_cell(cell_id) for cell_id in range(-20, 15)],
        "home_csv_lines": make_line_rows(CSV_LINES * 2),
        "shape_json_lines": make_line_rows(
            [make_document() for _ in range(num_rows)] + invalid_documents
        ),
        "staged_pair_lines": make_line_rows(PAIR_LINES * 2),
        "cube_definitions": [
            {"cube_id": i, "source_table": table, "definition_xml": xml}
            for i, (table, xml) in enumerate(DEFINITIONS, -1)
        ],
        "saved_conditions": [
            {"condition_id": i, "condition_text": text}
            for i, text in enumerate(CONDITIONS, -1)
        ],
    }

    # Foreign keys include null, skewed and unmatched values.
    foreign_keys = [None, 99, 0, 0, 0, *range(12)]
    lookups = {
        "orders": (
            "o_orderkey",
            {"o_custkey": foreign_keys, "o_orderdate": [None, *TIMESTAMPS]},
        ),
        "customer": ("c_custkey", {"c_nationkey": foreign_keys}),
        "nation": (
            "n_nationkey",
            {"n_name": [None, "A", "a", "A "], "n_regionkey": foreign_keys},
        ),
        "region": ("r_regionkey", {"r_name": [None, "", "North"]}),
        "part": ("p_partkey", {"p_brand": [None, "x", "X"]}),
    }
    for name, (key_col, values) in lookups.items():
        tables[name] = [{key_col: i, **sample_row(values)} for i in range(12)]
    lineitem_values = {
        "l_orderkey": foreign_keys,
        "l_partkey": foreign_keys,
        "l_extendedprice": [None, 1.5, -2.0, 40.0],
    }
    tables["lineitem"] = [
        {"l_extendedprice": NAN},
        *[sample_row(lineitem_values) for _ in range(num_rows)],
    ]
    return tables


def with_extremes(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Set numeric and timestamp columns of some rows to their types' boundary values, in place."""
    rng = random.Random(1)
    integers = [-(2**63), 2**63 - 1, 2**62, 0, None]
    timestamps = [
        datetime.datetime.min,
        datetime.datetime(1582, 10, 10, 5, 5),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.datetime.max,
    ]
    for shape in tables["shape_results"][::3]:
        shape.update(
            {name: rng.choice(integers) for name in ("h", "w", "image_id", "flags")}
        )
        shape["measured_at"] = rng.choice(timestamps)
        shape["features"] = {
            "area": rng.choice(integers[1:]),
            "elongation": rng.choice([1e308, 1e-300, -1.0]),
            "intensity": rng.choice([1e308, -1e308, 5.0]),
        }
    for sale in tables["home_sales"][::10]:
        sale["loaded_at"] = rng.choice(timestamps)
    for name, key_col in (("home_sales", "sale_id"), ("stored_cells", "cell_id")):
        tables[name][0][key_col], tables[name][1][key_col] = integers[:2]
    return tables


def without_values(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with every nullable column omitted, so it is written as null."""
    return {
        name: [
            {column: row[column] for column in row.keys() & NON_NULLABLE_COLUMNS}
            for row in rows
        ]
        for name, rows in tables.items()
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``folder`` as Parquet. Those missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
