"""Tests for versioned tables, stored cubes and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from cubeloom import Folder, StoredCube, VersionedTable
from cubeloom.errors import ConditionError, DefinitionError, StorageError
from cubeloom.plans.measures import total
from cubeloom.sources.layers import LayeredTable
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import new_scratch_path, get_shared_folder
from tests.compare import assert_same_rows
from tests.failures import stop_before_publishing


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    table = VersionedTable(spark, path)
    with pytest.raises(StorageError):
        table.read()
    table.append(spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().where(assert_true(col("id") < 2, "broken row").isNull())
        )
    with stop_before_publishing("table"):
        table.replace(spark.range(9))
    assert_same_rows(VersionedTable(spark, path).read(), spark.range(3))


def test_table_can_be_replaced_by_query_on_itself(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "json")
    table.append(spark.range(4))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id < 2"))
    assert (
        snapshot_df.count(),
        VersionedTable(spark, str(tmp_path)).read().count(),
    ) == (4, 2)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "label string, n int"
    table = VersionedTable(spark, str(tmp_path), partition=col("label"))
    table.append(
        create_local_dataframe(
            spark, [("a/b: [c]*", 1), (None, 2), ("", 3), ("z", 4)], schema
        )
    )
    unaffected_paths = table.folders(["z"])
    deletes_df = create_local_dataframe(spark, [("a/b: [c]*", 1), (None, 2)], schema)
    table.merge(deletes_df, lambda stored, changes: stored.exceptAll(changes))
    assert_same_rows(table.read(), [("", 3), ("z", 4)])
    assert table.folders(["z"]) == unaffected_paths


def test_upserts_preserve_large_layer_and_bound_layer_count(spark, tmp_path):
    def open_table():
        return LayeredTable.keyed(spark, str(tmp_path), ["id"])

    open_table().add(spark.range(20_000).withColumn("step", lit(0)))
    base_paths = open_table().table.folders()
    with stop_before_publishing(tmp_path.name):
        open_table().add(create_local_dataframe(spark, [(-9, 1)], "id long, step int"))
    for step in range(1, 8):
        open_table().add(
            create_local_dataframe(
                spark, [(None, step), (step % 2, step)], "id long, step int"
            )
        )
        assert (
            open_table().table.folders()[:1] == base_paths
            and len(open_table().table.folders()) <= 3
        )
    assert_same_rows(open_table().read().where("step > 0"), [(None, 7), (0, 6), (1, 7)])
    open_table().compact()
    assert VersionedTable(spark, str(tmp_path)).read().count() == 20_001


def test_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,v\n" a ""b"", c",1\n,2\n')
    df = Folder.csv_with_header(spark, str(tmp_path), "k string, v int").read()
    assert_same_rows(df, [(' a "b", c', 1), (None, 2)])
    with pytest.raises(Exception, match="header does not conform"):
        Folder.csv_with_header(spark, str(tmp_path), "k string, w int").read().collect()


def test_rejects_write_conflicts_and_schema_or_partitioning_mismatches(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    stale_writer = VersionedTable(spark, str(tmp_path))
    writer.append(spark.range(1))
    with pytest.raises(StorageError):
        stale_writer.append(spark.range(2))
    with pytest.raises(StorageError):
        writer.append(spark.range(1).toDF("other"))
    with pytest.raises(StorageError):
        VersionedTable(spark, str(tmp_path), partition=col("id") % 2).append(
            spark.range(1)
        )
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_stored_cube_queries_use_narrowest_covering_cuboid(spark, tmp_path):
    records = [(1, 1, 1, 5), (1, 2, 1, 6), (None, 2, 2, 7)]
    df = create_local_dataframe(spark, records, "a int, b int, c int, v int")
    cube_args = (spark, str(tmp_path), ["a", "b", "c"], [total("total", "v")])
    StoredCube(*cube_args).build(df, [["a", "b"], ["a"]])
    cube = StoredCube(*cube_args)

    assert_same_rows(cube.answer(["a"], col("b") == 2), [(1, 6), (None, 7)])
    assert_same_rows(cube.answer([], "{a: null}"), [(7,)])
    assert cube.answer([], "{a: null}").inputFiles() == cube.read(["a"]).inputFiles()
    uncovered_queries = [
        ([], condition) for condition in (col("c") == 1, "{c: 1}", col("total") > 1)
    ]
    for query_args in [(["c"], None), *uncovered_queries]:
        with pytest.raises(DefinitionError):
            cube.answer(*query_args)
    with pytest.raises(ConditionError):
        cube.answer([], "{v: 5}")
    with pytest.raises(DefinitionError):
        cube.read(["b"])


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert Path(new_scratch_path(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
