"""A plain folder of files in any format that Spark has a data source for."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubeloom import settings
from cubeloom.errors import StorageError
from cubeloom.sources.files import HadoopFileSystem

# By default Spark reads malformed values as null, which a sum would silently count as 0.
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_QUOTE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_COMPLETE, _RUN = "_COMPLETE", "_run-"


class Folder:
    """The path and file format of a dataset. Writes never delete existing files.

    If ``schema`` is omitted, reads use the schema recorded on write by this instance, or infer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.format = format
        self.options = dict(options or {})
        self.schema = schema

    @classmethod
    def csv_with_header(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        **options: str,
    ) -> "Folder":
        """Return a folder of CSV files whose header rows must match ``schema``."""
        csv_options = {
            **CSV_QUOTE_OPTIONS,
            "header": "true",
            "enforceSchema": "false",
            **options,
        }
        return cls(spark, path, "csv", csv_options, schema)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return HadoopFileSystem(self.spark, self.path).exists(self.path)

    def require_absent(self) -> None:
        """Raise ``StorageError`` if the folder exists, to fail fast before computing its contents."""
        if self.exists():
            raise StorageError(f"{self.path} already exists")

    def read(self) -> DataFrame:
        """Read all rows. A corrupt file or malformed value fails the job that reads it."""
        return self.spark.read.load(
            self.path, self.format, self.schema, **self._read_options()
        )

    def watch(self, **options: str) -> DataFrame:
        """Stream files from the folder and its subfolders in bounded micro-batches."""
        if "maxFilesPerTrigger" not in options:
            options.setdefault(
                "maxBytesPerTrigger", str(settings.batch_bytes(self.spark))
            )
        options = {**self._read_options(), "recursiveFileLookup": "true", **options}
        return self.spark.readStream.load(
            self.path, self.format, self.schema, **options
        )

    def create(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to the folder, which must not exist yet."""
        self.require_absent()
        self._write(df, "errorifexists", partition_by)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` as new files."""
        self._write(df, "append", partition_by)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the data visible to readers with ``df``.

        The data is staged in a hidden subfolder first, so a failed job leaves the previous data
        intact. The old and new files are then swapped, and the old ones remain in that subfolder.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        run_dir = f"{self.path}/{_RUN}{uuid.uuid4().hex}"
        Folder(self.spark, f"{run_dir}/new", self.format, self.options).create(df)
        existing_names = [
            name for name in fs.names(self.path) if not name.startswith(_RUN)
        ]
        for name in sorted(existing_names, key=lambda name: name != _COMPLETE):
            fs.move(f"{self.path}/{name}", f"{run_dir}/earlier/{name}")
        for name in fs.names(f"{run_dir}/new"):
            fs.move(f"{run_dir}/new/{name}", f"{self.path}/{name}")
        fs.publish_text(f"{self.path}/{_COMPLETE}", "")

    def require_complete(self) -> None:
        """Raise ``StorageError`` if the folder is missing or an ``overwrite`` left it incomplete."""
        if not self.exists():
            raise StorageError(f"{self.path} does not exist")
        names = HadoopFileSystem(self.spark, self.path).names(self.path)
        if _COMPLETE not in names and any(name.startswith(_RUN) for name in names):
            raise StorageError(f"the last write to {self.path} did not finish")

    def _write(self, df: DataFrame, mode: str, partition_by: Sequence[str]) -> None:
        df.write.save(
            self.path, self.format, mode, list(partition_by) or None, **self.options
        )
        self.schema = self.schema or df.schema

    def _read_options(self) -> dict[str, str]:
        return {**STRICT_READ_OPTIONS, **self.options}
