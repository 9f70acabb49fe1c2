"""Text ingestion that records a validation status for every input line.

A *line table* has a ``line`` column plus locator columns, such as ``line_id``. Validation adds
``status`` and ``reason``. The result is written in a single pass, partitioned by status into a
typed table and a quarantine.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from cubeloom.errors import BadLineError
from cubeloom.sources.folder import Folder

LOADED = "loaded"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a line table; ``line_id`` is unique and increases within each file."""
    return (
        Folder(spark, path, "text")
        .read()
        .select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file"),
            col("value").alias("line"),
        )
    )


def read_lines_stream(source: Folder, **options: str) -> DataFrame:
    """Read a folder in ``text`` format as a streaming line table."""
    stream_df = source.watch(**options)
    return stream_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def build_validated_lines(
    lines: DataFrame,
    locator_cols: Sequence[str],
    status: Column,
    reason: Column,
    record: Column,
) -> DataFrame:
    """Project to the common validation schema: raw text for invalid lines, a record for valid ones."""
    result = struct(
        status.alias("status"), reason.alias("reason"), record.alias("record")
    )
    return lines.select(*locator_cols, "line", inline(array(result))).select(
        *locator_cols,
        "status",
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
        when(col("status") == LOADED, col("record")).alias("record"),
    )


def get_locator_columns(lines: DataFrame) -> list[str]:
    """Return the names of the columns that identify a line's source location."""
    return [name for name in lines.columns if name != "line"]


def get_valid_records(validated_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the typed records of loaded lines, plus ``extra_cols`` derived from locator columns."""
    return validated_df.where(col("status") == LOADED).select("record.*", *extra_cols)


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated_df.where(
        (col("status") != LOADED) & col("reason").isNotNull()
    ).drop("record")


def require_valid_lines(validated_df: DataFrame) -> None:
    """Raise ``BadLineError`` if any line was rejected."""
    invalid_row = bad_lines(validated_df).drop("line", "status").first()
    if invalid_row is not None:
        raise BadLineError(
            ", ".join(
                f"{name}: {value}" for name, value in invalid_row.asDict().items()
            )
        )


def get_validation_results(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each line's status with its parsed values or rejection reason.

    If ``strict``, an invalid line raises ``BadLineError`` instead.
    """
    if strict:
        require_valid_lines(validated_df)
    return validated_df.select(*validated_df.drop("line", "record").columns, "record.*")


@dataclass(frozen=True)
class Import:
    """Validated lines partitioned by status, so loaded and quarantined rows can be read separately."""

    folder: Folder

    @classmethod
    def store(
        cls, validated_df: DataFrame, path: str, strict: bool = False
    ) -> "Import":
        """Write validated lines to a new folder. If ``strict``, fail before writing if any is invalid."""
        folder = Folder(validated_df.sparkSession, path)
        if strict:
            require_valid_lines(validated_df)
        folder.create(validated_df, partition_by=["status"])
        return cls(folder)

    def table(self, *extra_cols: Column) -> DataFrame:
        """Read the typed records; see ``get_valid_records``."""
        return get_valid_records(self.folder.read(), *extra_cols)

    def quarantine(self) -> DataFrame:
        """Read the rejected lines."""
        return bad_lines(self.folder.read())

    def ledger(self) -> DataFrame:
        """Read each line's ID and status, with its parsed values if it was loaded."""
        return self.folder.read().select("line_id", "status", "record.*")
