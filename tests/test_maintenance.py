"""Test that materialized cuboids stay correct after interruptions, reruns and out-of-order input."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from cubeloom import Folder, StoredCube, VersionedTable, settings
from cubeloom.errors import StorageError
from cubeloom.jobs import cell_targets, edits, incremental
from cubeloom.jobs.cell_store import CellStore
from cubeloom.jobs.cuboid_job import store_cells
from cubeloom.operators.cuboid import cuboid as cuboid_of
from cubeloom.operators.edits import ChangeFeed
from cubeloom.plans.measures import maximum, minimum, row_count, total
from cubeloom.sources.literal import create_local_dataframe
from tests.compare import assert_same_rows
from tests.failures import stop_before_publishing

FEED = ChangeFeed("id", ["k", "v"])
RECORDS = [
    (1, "a", 1.0),
    (2, "a", 9.0),
    (3, "b", float("nan")),
    (4, "b", 2.0),
    (5, None, None),
]


def make_records(spark):
    return create_local_dataframe(spark, RECORDS, "id int, k string, v double")


def make_change_feed(spark, rows):
    return create_local_dataframe(
        spark, rows, "edit_id int, op string, id int, k string, v double"
    )


@pytest.fixture
def loads(spark):
    rows = [(datetime.datetime(2024, month, 1), "k", month) for month in (1, 2, 2, 4)]
    return create_local_dataframe(spark, rows, "at timestamp_ntz, k string, v int")


def test_interrupted_build_resumes_with_unfinished_months(spark, loads, tmp_path):
    def build(df):
        path = str(tmp_path / "months")
        measures = [total("total", "v")]
        return incremental.build_by_load_month(
            df, "at", ["k"], measures, path, months_per_step=1
        )

    with stop_before_publishing("months", after=1):
        build(loads)
    assert VersionedTable(spark, str(tmp_path / "months")).partitions() == [
        "2024-01-01"
    ]
    resumed_table = build(loads.withColumn("v", col("v") * 10))
    totals = resumed_table.read().select(F.month("load_month"), "total")
    assert_same_rows(totals, [(1, 1), (2, 40), (4, 40)])
    assert build(loads).version == resumed_table.version


def test_partially_loaded_month_is_completed_on_next_build(loads, tmp_path):
    def build(df):
        table = incremental.build_by_load_month(
            df, "at", [], [row_count("n")], str(tmp_path)
        )
        return table, table.read().select(F.month("load_month"), "n")

    initial_table, counts = build(loads.where("v < 3").distinct())
    assert_same_rows(counts, [(1, 1), (2, 1)])
    updated_table, counts = build(loads)
    assert_same_rows(counts, [(1, 1), (2, 2), (4, 1)])
    assert updated_table.folders(["2024-01-01"]) == initial_table.folders(
        ["2024-01-01"]
    )
    with pytest.raises(StorageError, match="no longer has"):
        build(loads.distinct())


def test_row_with_tied_load_time_is_ingested_or_raises(spark, tmp_path):
    def refresh(*ids, row_id):
        rows = [(record_id, datetime.datetime(2024, 1, 1)) for record_id in ids]
        store = CellStore(spark, str(tmp_path / f"by-{row_id}"), [], [row_count("n")])
        source_df = create_local_dataframe(spark, rows, "id int, at timestamp_ntz")
        incremental.refresh(store, source_df, "at", row_id=row_id)
        return store.read().first().n

    assert [refresh(*ids, row_id="id") for ids in ([5], [5, 6], [5, 6])] == [1, 2, 2]
    assert refresh(5, row_id=None) == 1
    for row_id in ("id", None):
        with pytest.raises(StorageError, match="behind"):
            refresh(4, 5, 6, row_id=row_id)


def test_refresh_processes_each_load_exactly_once(spark, loads, tmp_path):
    def open_store():
        return CellStore(spark, str(tmp_path / "cells"), ["k"], [total("total", "v")])

    incremental.refresh(open_store(), loads.limit(0), "at")
    incremental.refresh(open_store(), loads, "at", before="2024-02-01")
    with stop_before_publishing("cells"):
        incremental.refresh(open_store(), loads, "at")
    assert_same_rows(open_store().read(), [("k", 1)])
    altered_history = loads.withColumn("v", when(col("v") > 1, col("v")).otherwise(100))
    for cutoff in (None, None, "2024-03-01"):
        incremental.refresh(open_store(), altered_history, "at", cutoff)
        assert_same_rows(open_store().read(), [("k", 9)])


def test_refresh_is_unaffected_by_session_time_zone_change(
    spark, loads, tmp_path, configure
):
    loads.withColumn("at", col("at").cast("timestamp_ltz")).write.parquet(
        str(tmp_path / "loads")
    )
    store = CellStore(spark, str(tmp_path / "cells"), ["k"], [total("total", "v")])
    for time_zone in ("America/Lima", "Asia/Tokyo"):
        configure({"spark.sql.session.timeZone": time_zone})
        incremental.refresh(store, spark.read.parquet(str(tmp_path / "loads")), "at")
    assert_same_rows(store.read(), [("k", 9)])


def test_refreshing_non_empty_cube_requires_watermark(spark, loads, tmp_path):
    cube = StoredCube(spark, str(tmp_path), ["k", "v"], [row_count("n")])
    cube.build(loads.limit(0), [["k"], []])
    for cutoff in ("2024-02-01", None, None):
        incremental.refresh(cube, loads, "at", cutoff)
    assert_same_rows(cube.read(), [(1, "k", None, 4), (3, None, None, 4)])
    cube.build(loads)
    with pytest.raises(StorageError):
        incremental.refresh(cube, loads, "at")


def test_change_feed_merge_ignores_duplicate_and_stale_edits(spark, tmp_path):
    def merge(*rows):
        path = str(tmp_path / "facts")
        merged_df = edits.merge_change_feed(
            path, make_records(spark), make_change_feed(spark, rows), FEED, quarantine
        )
        return dict(merged_df.select("id", "last_edit_id").collect())

    quarantine = VersionedTable(spark, str(tmp_path / "aside"))
    first_batch = [
        (7, "delete", 1, None, None),
        (8, "insert", 6, "c", 1.0),
        (9, "noop", 2, None, None),
    ]
    expected = {2: None, 3: None, 4: None, 5: None, 6: 8}
    assert merge(*first_batch) == expected
    with stop_before_publishing("facts"):
        merge((20, "delete", 2, None, None))
    assert merge(*first_batch, (3, "update", 1, "z", 0.0)) == expected
    assert merge((10, "update", 1, "z", 0.0)) == {**expected, 1: 10}
    assert_same_rows(quarantine.read(), first_batch[2:])


def make_edited_cuboid(spark, tmp_path):
    measures = [
        row_count("n"),
        total("total", "v"),
        minimum("low", "v"),
        maximum("high", "v"),
    ]
    return edits.ChangeFeedCuboid(
        str(tmp_path), ["k"], measures, make_records(spark), FEED
    )


def test_edits_correct_min_max_and_nan_and_rewrite_only_affected_cells(spark, tmp_path):
    cuboid = make_edited_cuboid(spark, tmp_path)
    cuboid.start()
    (initial_folder,) = cuboid.cells.table.folders()
    with stop_before_publishing("cells"):
        cuboid.apply(make_change_feed(spark, [(99, "delete", 1, None, None)]))

    cuboid = make_edited_cuboid(spark, tmp_path)
    changes_df = make_change_feed(
        spark, [(1, "update", 2, "c", 5.0), (2, "delete", 3, None, None)]
    )
    cuboid.apply(changes_df)
    expected = [
        ("a", 1, 1.0, 1.0, 1.0),
        ("b", 1, 2.0, 2.0, 2.0),
        ("c", 1, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(cuboid.read(), [*expected, (None, 1, 0.0, None, None)])
    base_folder, delta_folder = cuboid.cells.table.folders()
    assert base_folder == initial_folder and spark.read.parquet(
        delta_folder
    ).count() == len(expected)
    version = cuboid.cells.table.version
    cuboid.apply(changes_df)
    assert cuboid.cells.table.version == version


@pytest.fixture
def many_records(spark, configure):
    configure({settings.SMALL_TABLE_BYTES: "0", "parquet.page.row.count.limit": "1000"})
    cell_key = (col("id") % 50_000).cast("string")
    value = xxhash64("id") / 1e18
    return (
        spark.range(1_200_000)
        .select(col("id").cast("int"), cell_key, value)
        .toDF("id", "k", "v")
    )


def measure_io_bytes(spark, action):
    """Run ``action`` and return the bytes it reads and writes through Hadoop file systems."""

    def get_io_counters():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return [
            sum(x.getBytesRead() for x in fs_stats),
            sum(x.getBytesWritten() for x in fs_stats),
        ]

    baseline = get_io_counters()
    action()
    return [after - before for after, before in zip(get_io_counters(), baseline)]


def test_single_edit_reads_and_writes_small_fraction_of_large_cuboid(
    spark, tmp_path, many_records, configure
):
    # Disable vectored reads because the file system statistics do not count them.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    measures = [row_count("n"), minimum("low", "v")]
    cuboid = edits.ChangeFeedCuboid(str(tmp_path), ["k"], measures, many_records, FEED)
    _, initial_bytes = measure_io_bytes(spark, cuboid.start)
    min_record_id = many_records.where("k = '7'").orderBy("v").first().id
    changes_df = make_change_feed(spark, [(1, "update", min_record_id, "8", -99.0)])
    bytes_read, bytes_written = measure_io_bytes(
        spark, lambda: cuboid.apply(changes_df)
    )
    assert 0 < bytes_read < initial_bytes / 10 and bytes_written < initial_bytes / 100
    assert spark.read.parquet(cuboid.cells.table.folders()[-1]).count() == 2
    assert_same_rows(
        cuboid.read(), cuboid_of(FEED.edited(many_records, changes_df), ["k"], measures)
    )


def test_single_edit_appends_one_row_to_large_fact_table(spark, tmp_path, many_records):
    def merge(*rows):
        quarantine = VersionedTable(spark, str(tmp_path / "aside"))
        return edits.merge_change_feed(
            path, many_records, make_change_feed(spark, rows), FEED, quarantine
        )

    path = str(tmp_path / "facts")
    merge()
    (initial_folder,) = VersionedTable(spark, path).folders()
    assert_same_rows(
        merge((1, "update", 5, "z", 0.0)).where("id = 5"), [(5, "z", 0.0, 1)]
    )
    base_folder, delta_folder = VersionedTable(spark, path).folders()
    assert (
        base_folder == initial_folder and spark.read.parquet(delta_folder).count() == 1
    )


def test_deleting_huge_value_preserves_sum_precision(spark, tmp_path):
    measures = [row_count("n"), total("total", "v")]
    cuboid = edits.ChangeFeedCuboid(
        str(tmp_path), ["k"], measures, make_records(spark), FEED
    )
    for edit in [(1, "insert", 9, "a", 1e300), (2, "delete", 9, None, None)]:
        cuboid.apply(make_change_feed(spark, [edit]))
    assert_same_rows(cuboid.read().where("k = 'a'"), [("a", 2, 10.0)])


def test_out_of_order_edits_match_full_rebuild(spark, tmp_path, configure):
    configure({settings.SMALL_TABLE_BYTES: "0"})
    rng = random.Random(3)
    state = {row[0]: row[1:] for row in RECORDS}
    changes = [
        (
            i,
            rng.choice(["update", "update", "delete"]),
            i % 7,
            rng.choice(["a", "b", None]),
            i / 2,
        )
        for i in range(21)
    ]
    for _, operation, key, *fields in changes:
        state[key] = None if operation == "delete" else fields
    rng.shuffle(changes)
    for start in (0, 7, 14):
        make_edited_cuboid(spark, tmp_path).apply(
            make_change_feed(spark, changes[start : start + 9])
        )

    active_rows = [fields for fields in state.values() if fields]
    values_by_cell = {
        cell: [v for k, v in active_rows if k == cell] for cell, _ in active_rows
    }
    expected = [(k, len(v), sum(v), min(v), max(v)) for k, v in values_by_cell.items()]
    assert_same_rows(make_edited_cuboid(spark, tmp_path).read(), expected)


def test_target_is_compacted_and_upserted_in_place(spark, tmp_path):
    def make_cells(*rows):
        return create_local_dataframe(spark, rows, "k string, fact_value bigint")

    def read_target():
        return VersionedTable(spark, target.path).read().drop("_id")

    target = VersionedTable(spark, str(tmp_path / "cells"))
    store_cells(make_cells(("a", 1), ("b", 2)), ["k"], target)
    store_cells(make_cells(("a", 3)), ["k"], target)
    with stop_before_publishing("cells"):
        cell_targets.compact(target.read(), "_id", target)
    with stop_before_publishing("cells"):
        cell_targets.upsert_cells(make_cells(("b", 0)), ["k"], target)
    assert read_target().count() == 3

    for expected_dropped in (1, 0):
        report = cell_targets.compact(target.read(), "_id", target)
        assert sum(row.dropped for row in report.collect()) == expected_dropped
        assert_same_rows(read_target(), [("a$", 3.0), ("b$", 2.0)])
    for _ in range(2):
        cell_targets.upsert_cells(
            make_cells(("b", 5), (None, 1), ("", 1)), ["k"], target
        )
        assert_same_rows(read_target(), [("a$", 3.0), ("b$", 5.0), ("$", 2.0)])


def test_malformed_cell_keys_are_quarantined(spark, tmp_path):
    rows = [(1, "a$", 1.0), (2, None, 1.0), (3, "a$b$", 1.0), (4, "a$\n", 1.0)]
    documents = create_local_dataframe(
        spark, rows, "id int, dimensions string, fact_value double"
    )
    quarantine = Folder(spark, str(tmp_path / "bad"))
    cube_df = cell_targets.build_cube_from_keys(documents, "id", ["k"], quarantine)
    assert_same_rows(cube_df, [(0, "a", 1, 1.0), (1, None, 1, 1.0)])
    assert_same_rows(quarantine.read().select("id"), [(2,), (3,), (4,)])
