"""Tests for exactly-once stream processing, including when a micro-batch fails between writes."""

import datetime

import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cubeloom import Folder, VersionedTable, settings
from cubeloom.errors import StorageError
from cubeloom.jobs.cell_store import CellStore
from cubeloom.plans.measures import last_fact, row_count, total, value_count
from cubeloom.sources.lines import read_lines_stream
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.streaming import cuboids
from cubeloom.streaming.batches import MicroBatch, StreamConfig
from cubeloom.streaming.replay import replay_rows
from tests.compare import assert_same_rows
from tests.failures import stop_before_publishing


class StreamHarness:
    """Provide an input folder, a checkpoint and tables that are reopened for each run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox = Folder(spark, str(folder / "inbox"))
        self.side = Folder(spark, str(folder / "side"))
        self.run = StreamConfig(str(folder / "checkpoint"))

    def deliver(self, schema, *rows):
        self.inbox.append(create_local_dataframe(self.spark, rows, schema))

    def store(self, dimensions, measures):
        return CellStore(self.spark, str(self.folder / "cells"), dimensions, measures)

    def table(self, name):
        return VersionedTable(self.spark, str(self.folder / name))


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_batch_retry_is_idempotent_and_keeps_latest_fact(site):
    def run_stream():
        store = site.store(["k"], [row_count("n"), *last_fact("fact_value", "v", "id")])
        stream_df = site.inbox.watch()
        totals_table = site.table("total")
        cuboids.maintain_cuboid_and_total(
            stream_df, store, totals_table, site.run
        ).awaitTermination()

    site.deliver("id int, k string, v bigint", (5, "a", 50), (6, None, 60))
    run_stream()
    site.deliver("id int, k string, v bigint", (1, "a", 10), (7, None, None))
    with stop_before_publishing("total"):
        run_stream()
    assert_same_rows(site.table("total").read(), [("total_sum", 110)])
    run_stream()
    assert_same_rows(site.table("cells").read(), [("a", 2, 5, 50), (None, 2, 7, 0)])
    assert_same_rows(site.table("total").read(), [("total_sum", 50)])


def test_bad_line_is_quarantined_once(spark, site):
    def run_stream():
        lines_df = read_lines_stream(Folder(spark, site.inbox.path, "text"))
        store = site.store(["depth", "k"], [total("total", "v")])
        schema = StructType.fromDDL("k string, v int")
        query = cuboids.maintain_csv_rollup(
            lines_df, schema, store, site.side, site.run
        )
        query.awaitTermination()

    (site.folder / "inbox").mkdir()
    (site.folder / "inbox" / "first.csv").write_text("k,v\na,1\n,2\na,x\n")
    with stop_before_publishing("cells"):
        run_stream()
    run_stream()
    assert_same_rows(
        site.table("cells").read(), [(1, "a", 1), (1, None, 2), (0, None, 3)]
    )
    (bad_row,) = site.side.read().collect()
    assert (bad_row.line, bad_row.reason) == (
        "a,x",
        "v is no int",
    ) and bad_row.file.endswith("first.csv")


def test_late_and_null_event_time_rows_reach_side_output_once(site):
    def run_stream():
        late_count = value_count("late", when(col("is_late"), 1))
        store = site.store(["hour_start"], [row_count("n"), late_count])
        side_output = site.side
        stream_df = site.inbox.watch()
        query = cuboids.maintain_hourly_cuboid(
            stream_df, "at", "came", hour, store, side_output, site.run
        )
        query.awaitTermination()

    noon = datetime.datetime(2024, 1, 1, 12)
    hour = datetime.timedelta(hours=1)
    events = [
        (1, noon, noon + hour),
        (2, noon + hour / 2, noon + 2 * hour),
        (3, None, noon),
    ]
    site.deliver("id int, at timestamp_ntz, came timestamp_ntz", *events)
    with stop_before_publishing("cells"):
        run_stream()
    run_stream()
    assert_same_rows(site.table("cells").read(), [(noon, 2, 1)])
    side_output_df = site.side.read().select("id", "reason")
    assert_same_rows(side_output_df, [(2, "late"), (3, "no event time")])


def test_deduplicates_across_batches_failures_and_restarts(site):
    def run_stream():
        deduplicated_df = cuboids.deduplicate_stream(site.inbox.watch(), ["k", "x"])
        cuboids.maintain_cuboid(
            deduplicated_df, site.store(["k"], [row_count("n")]), site.run
        ).awaitTermination()

    nan = float("nan")
    site.deliver("k string, x double", ("a", nan), ("a", nan), ("a", 0.0), (None, None))
    with stop_before_publishing("cells"):
        run_stream()
    site.deliver(
        "k string, x double", ("a", -nan), ("a", -0.0), (None, None), ("a", 1.0)
    )
    run_stream()
    assert_same_rows(site.table("cells").read(), [("a", 3), (None, 1)])


def test_deduplication_state_survives_failure_after_sink_write(site):
    def read_deduplicated_stream():
        return cuboids.deduplicate_stream(site.inbox.watch(), ["k"])

    def write_then_fail(batch):
        batch.write_once(store.table, store.add_rows, batch.rows)
        raise RuntimeError("stopped by the test")

    store = site.store(["k"], [row_count("n")])
    site.deliver("k string", ("a",))
    with pytest.raises(Exception, match="stopped by the test"):
        site.run.start(read_deduplicated_stream(), write_then_fail).awaitTermination()
    site.deliver("k string", ("a",), ("b",))
    cuboids.maintain_cuboid(
        read_deduplicated_stream(), store, site.run
    ).awaitTermination()
    assert_same_rows(store.read(), [("a", 1), ("b", 1)])


def test_replay_emits_each_row_once_in_batches_ordered_by_arrival(spark):
    batches = {}

    def record_batch(batch):
        batches[batch.number] = sorted(row.id for row in batch.rows.collect())

    replay_rows(
        spark.range(90),
        "id",
        lambda stream_df, config: config.start(stream_df, record_batch),
    )
    assert list(batches) == [0, 1, 2] and all(batches.values())
    assert [row_id for batch in batches.values() for row_id in batch] == list(range(90))


def test_detects_lost_checkpoint(spark, site):
    table, df = site.table("rows"), spark.range(1)
    MicroBatch(df, "stream", 4).write_once(table, table.append, df)
    with pytest.raises(StorageError):
        MicroBatch(df, "stream", 0).write_once(table, table.append, df)


def test_detects_checkpoint_lost_after_first_batch(site):
    def run_stream(config):
        store = site.store(["k"], [row_count("n")])
        cuboids.maintain_cuboid(site.inbox.watch(), store, config).awaitTermination()

    site.deliver("k string", ("a",))
    run_stream(site.run)
    (site.folder / "checkpoint").rename(site.folder / "mislaid")
    site.deliver("k string", ("b",))
    with pytest.raises(Exception, match="another checkpoint"):
        run_stream(site.run)
    run_stream(StreamConfig(str(site.folder / "mislaid")))
    assert_same_rows(site.table("cells").read(), [("a", 1), ("b", 1)])


def test_size_limited_batches_write_only_affected_cells_exactly_once(
    spark, site, configure
):
    def open_store():
        return site.store(["id"], [row_count("n")])

    configure({settings.BATCH_BYTES: "1", settings.SMALL_TABLE_BYTES: "0"})
    open_store().add_rows(spark.range(20_000))
    (base_path,) = open_store().table.folders()
    site.deliver("id long", (1,), (1,))
    site.deliver("id long", (-1,))
    with stop_before_publishing("cells", after=1):
        cuboids.maintain_cuboid(
            site.inbox.watch(), open_store(), site.run
        ).awaitTermination()
    cuboids.maintain_cuboid(
        site.inbox.watch(), open_store(), site.run
    ).awaitTermination()

    first_path, *batch_paths = open_store().table.folders()
    assert first_path == base_path and [
        spark.read.parquet(path).count() for path in batch_paths
    ] == [1, 1]
    assert_same_rows(open_store().read().where("id < 2"), [(-1, 1), (0, 1), (1, 3)])
    open_store().compact()
    assert site.table("cells").read().count() == 20_001
