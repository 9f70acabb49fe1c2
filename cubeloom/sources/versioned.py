"""A versioned table with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed job loses the existing data and
a job cannot read the data it overwrites. Here each write goes to a new folder under ``data`` and
is then committed by a small numbered manifest under ``versions``, which lists the table's current
folders along with commit metadata (``notes``). Files are never deleted. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, nullif, nvl
from pyspark.sql.types import StructType

from cubeloom.errors import StorageError
from cubeloom.sources.files import HadoopFileSystem
from cubeloom.sources.folder import STRICT_READ_OPTIONS
from cubeloom.sources.literal import create_empty_dataframe
from cubeloom.workspace import checkpoint

CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "table_partition"
_WHOLE_TABLE_PARTITION = "all"
_NO_LABEL = "none"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    format: str = "parquet"
    partitioning: str | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A snapshot of the table at ``path``, as of opening it or this instance's latest commit.

    ``partition`` is a low-cardinality expression, such as a month, that gives each row's partition
    value. Partitions can be read and overwritten individually. All writers must use the same
    expression; readers can omit it. ``format`` defaults to the table's existing format, or Parquet
    for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str | None = None,
        options: Mapping[str, str] | None = None,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = dict(options or {})
        self._partition_by(partition)
        self._files = HadoopFileSystem(spark, self.path)
        self._current = self._latest_version()
        self.format = format or self._current.format

    @property
    def version(self) -> int:
        """The current version number, which equals the number of commits."""
        return self._current.number

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        if not self.exists():
            raise StorageError(f"no finished write in {self.path}")
        return StructType.fromJson(self._current.schema)

    @property
    def notes(self) -> dict:
        """The metadata committed together with the data."""
        return dict(self._current.notes)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current.schema is not None

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._current.folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if self._label is None:
            return {_WHOLE_TABLE_PARTITION}
        return set(rows.agg(collect_set(self._label)).first()[0])

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data folders. Unreferenced ones under ``data`` are safe to expire."""
        return [
            f"{self.path}/data/{folder}"
            for partition, folders in self._current.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def size(self, partitions: Collection[str] | None = None) -> int:
        """Return the stored size in bytes of the current version, or of the given partitions."""
        sizes = self._current.sizes.items()
        return sum(
            size
            for partition, size in sizes
            if partitions is None or partition in partitions
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Later writes do not affect the result."""
        options = {**STRICT_READ_OPTIONS, "recursiveFileLookup": "true", **self.options}
        if folders := self.folders(partitions):
            return self.spark.read.load(
                folders, self._current.format, self.schema, **options
            )
        return create_empty_dataframe(self.spark, self.schema)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self.replace_partitions(rows, (), **notes)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self.replace_partitions(rows, self.partitions(), **notes)

    def start_over(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table like ``replace``, and discard the now stale commit metadata."""
        self._commit(rows, self.partitions(), notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **notes
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``."""
        self._commit(rows, partitions, self.notes | notes)

    def put_partition(
        self,
        partition_value: str,
        rows: DataFrame,
        replaced_partitions: Collection[str] = (),
        **notes,
    ) -> None:
        """Overwrite a single partition with ``rows`` and drop ``replaced_partitions``.

        All rows are written to ``partition_value`` without evaluating the partition expression.
        """
        self._commit(
            rows,
            [partition_value, *replaced_partitions],
            self.notes | notes,
            partition_value,
        )

    def revert(self, version: int) -> None:
        """Base reads and the next write on an earlier version. Version 0 precedes any write."""
        self._current = replace(self._load(version), number=self.version)

    def merge(
        self, changes_df: DataFrame, combine_fn: CombineFunction, **notes
    ) -> None:
        """Rewrite only the affected partitions, as ``combine_fn(existing_df, changes_df)``."""
        if self._label is not None:
            changes_df = checkpoint(changes_df)
        affected_partitions = self.partitions_of(changes_df)
        self.replace_partitions(
            combine_fn(self.read(affected_partitions), changes_df),
            affected_partitions,
            **notes,
        )

    def _partition_by(self, partition: Column | None) -> None:
        self._label = self._partitioning = None
        if partition is not None:
            self._partitioning = str(partition)
            self._label = nvl(nullif(partition.cast("string"), lit("")), lit(_NO_LABEL))

    def _commit(
        self,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        notes: dict,
        partition_value: str | None = None,
    ) -> None:
        current_folders = self._current.folders.items()
        folders = {
            partition: list(names)
            for partition, names in current_folders
            if partition not in replaced_partitions
        }
        if folders:
            self._require_same_layout(rows)
        sizes = {
            partition: self._current.sizes.get(partition, 0) for partition in folders
        }
        for partition, folder in self._write(rows, partition_value).items():
            folders.setdefault(partition, []).append(folder)
            sizes[partition] = sizes.get(partition, 0) + self._files.size(
                f"{self.path}/data/{folder}"
            )
        version = _Version(
            number=self.version + 1,
            format=self.format,
            partitioning=self._partitioning,
            schema=rows.schema.toNullable().jsonValue(),
            folders=folders,
            sizes=sizes,
            notes=notes,
        )
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._current = version

    def _write(self, rows: DataFrame, partition_value: str | None) -> dict[str, str]:
        """Write ``rows`` and return the output folder of each partition.

        Rows go to ``partition_value`` if given, and otherwise follow the table's partitioning.
        """
        folder = f"{self.version + 1:010d}-{uuid.uuid4().hex}"
        path = f"{self.path}/data/{folder}"
        if partition_value is not None or self._label is None:
            rows.write.save(path, self.format, **self.options)
            return {partition_value or _WHOLE_TABLE_PARTITION: folder}
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._label).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.save(
            path, self.format, partitionBy=_PARTITION_COLUMN, **self.options
        )
        partition_folders = [
            entry
            for entry in self._files.names(path)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            unquote(entry.partition("=")[2]): f"{folder}/{entry}"
            for entry in partition_folders
        }

    def _require_same_layout(self, rows: DataFrame) -> None:
        existing_layout = (
            self._current.format,
            self._current.partitioning,
            self.schema.simpleString(),
        )
        new_layout = (self.format, self._partitioning, rows.schema.simpleString())
        if existing_layout != new_layout:
            raise StorageError(
                f"{self.path} is laid out as {existing_layout}, not as {new_layout}"
            )

    def _latest_version(self) -> _Version:
        file_names = self._files.names(f"{self.path}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in file_names if name[0].isdigit()
        ]
        return self._load(max(versions, default=0))

    def _load(self, version: int) -> _Version:
        if not version:
            return _Version()
        return _Version(
            **json.loads(self._files.read_bytes(self._version_file(version)))
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"
