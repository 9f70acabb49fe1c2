"""Field profiling for schemaless collections, to help choose dimensions and facts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    map_entries,
    parse_json,
    sha2,
    struct,
    transform,
)

from cubeloom.functions.documents import json_type_of, json_skeleton, members
from cubeloom.workspace import checkpoint

_LEVELS_PER_PASS = 4


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return the count and ``share`` of ``documents`` per field ``path`` and JSON type (``kind``).

    Takes the result of ``read_documents``. Nested objects are flattened to any depth; arrays are
    not traversed. The collection is scanned once and deduplicated by document structure, so only
    distinct structures are flattened.
    """
    structures = documents.groupBy(json_skeleton(col("line")).alias("_text")).count()
    nodes = structures.select(
        sha2("_text", 256).alias("_layout"),
        "count",
        lit(None).cast("string").alias("path"),
        lit("object").alias("kind"),
        members(parse_json("_text")).alias("_members"),
    )
    flattened = []
    while not flattened or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_objects(nodes)
        nodes = checkpoint(nodes)
        flattened.append(nodes.where(col("_members").isNull()).drop("_members"))
        nodes = nodes.where(col("_members").isNotNull())

    # Deduplicate, since field names containing dots can produce the same path twice in a document.
    fields = (
        reduce(DataFrame.unionByName, flattened)
        .where(col("path").isNotNull())
        .distinct()
    )
    total_documents = (
        flattened[0].where(col("path").isNull()).agg(F.sum("count")).scalar()
    )
    field_counts = fields.groupBy("path", "kind").agg(F.sum("count").alias("documents"))
    return field_counts.withColumn("share", col("documents") / total_documents)


def _explode_objects(nodes: DataFrame) -> DataFrame:
    """Explode each unexpanded object into one row per field, keeping the parent row."""

    def make_node(path: Column, json_type: Column, children: Column) -> Column:
        return struct(
            path.alias("path"), json_type.alias("kind"), children.alias("_members")
        )

    def make_child(entry: Column) -> Column:
        value = entry["value"]
        return make_node(
            concat_ws(".", "path", entry["key"]), json_type_of(value), members(value)
        )

    parent = array(
        make_node(col("path"), col("kind"), lit(None).cast("map<string,variant>"))
    )
    with_children = concat(parent, transform(map_entries("_members"), make_child))
    return nodes.select("_layout", "count", inline(coalesce(with_children, parent)))
