"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cubeloom.errors import StorageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cubeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    """Return the root folder of this application's scratch paths."""
    return f"{get_shared_folder(spark)}/cubeloom/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage.

    Shuffles need many partitions to limit memory use, but reading the result back does not, so
    it is coalesced to two tasks per core.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    target_partitions = 2 * spark.sparkContext.defaultParallelism
    should_coalesce = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > target_partitions
    )
    return (
        checkpointed_df.coalesce(target_partitions)
        if should_coalesce
        else checkpointed_df
    )


def snapshot(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, for iterative algorithms.

    A checkpoint inherits its plan's size estimate, which joins multiply. After a few dozen joins,
    computing the estimate takes longer than the job itself. A file scan uses the actual size.
    """
    path = new_scratch_path(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
