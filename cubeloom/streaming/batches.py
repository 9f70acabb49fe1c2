"""Micro-batch processing with ``foreachBatch`` and exactly-once writes."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubeloom.errors import StorageError
from cubeloom.sources.files import HadoopFileSystem
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable

# State grows with the data, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark retries it with the same batch ID (``number``).

    ``stream`` is the query ID stored in the checkpoint, so it changes if the checkpoint is lost.
    """

    rows: DataFrame
    stream: str
    number: int

    def write_once(
        self, table: VersionedTable, write_fn: Callable[..., None], df: DataFrame
    ) -> None:
        """Call ``write_fn(df, **notes)`` unless ``table`` has already committed this batch.

        Only one stream may write to a table, because batch IDs are not comparable across streams.
        """
        stream_id, last_batch_id = table.notes.get("last_batch", (self.stream, -1))
        if stream_id != self.stream:
            raise StorageError(f"{table.path} was written under another checkpoint")
        if last_batch_id > self.number:
            raise StorageError(f"{table.path} is ahead of its stream's checkpoint")
        if last_batch_id < self.number:
            write_fn(df, last_batch=(self.stream, self.number))
        else:
            self._skip()

    def append_once(self, folder: Folder, df: DataFrame) -> None:
        """Idempotently write ``df`` as the partition ``batch=<number>``.

        ``folder`` must not be shared with another stream.
        """
        fs = HadoopFileSystem(folder.spark, folder.path)
        partition_path = f"{folder.path}/batch={self.number}"
        if fs.exists(partition_path):
            self._skip()
            return
        staging_path = f"{folder.path}/_draft-{uuid.uuid4().hex}"
        Folder(folder.spark, staging_path, folder.format, folder.options).create(df)
        fs.move(staging_path, partition_path)

    def _skip(self) -> None:
        """Write the batch to a no-op sink, as stateful operators commit only after a full read."""
        self.rows.write.save(format="noop", mode="append")


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger. By default, it stops once it has caught up."""

    checkpoint_path: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        fs = HadoopFileSystem(stream_df.sparkSession, self.checkpoint_path)

        @cache
        def get_stream_id() -> str:
            return json.loads(fs.read_bytes(f"{self.checkpoint_path}/metadata"))["id"]

        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**self.trigger)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    MicroBatch(batch_df, get_stream_id(), batch_id)
                )
            )
        )
        with _temporary_conf_defaults(stream_df.sparkSession, _LARGE_STATE_CONF):
            return writer.start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys while a stream starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
