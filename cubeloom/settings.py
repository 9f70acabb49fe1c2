"""Size thresholds for choosing between a simple query plan and a scalable one.

All are regular Spark session configs, so they can be set with ``--conf``.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.cubeloom.broadcastBytes"
WINDOW_ROWS = "spark.cubeloom.windowRows"
SMALL_TABLE_BYTES = "spark.cubeloom.smallTableBytes"
BATCH_BYTES = "spark.cubeloom.batchBytes"
CATALOG_GROUP_SIZE = "spark.cubeloom.catalogGroup"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast; larger tables use a salted join."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def window_rows(spark: SparkSession) -> int:
    """Return the maximum rows per window partition; larger groups are split first."""
    return max(2, int(spark.conf.get(WINDOW_ROWS, "65536")))


def small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size at which a table is read or rewritten in full."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(16 * 1024 * 1024)))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch; a batch always reads at least one file."""
    return int(spark.conf.get(BATCH_BYTES, str(16 * 1024**3)))


def catalog_group_size(spark: SparkSession) -> int:
    """Return the number of catalog entries per query plan; each uses one bit of a 64-bit mask."""
    return min(max(1, int(spark.conf.get(CATALOG_GROUP_SIZE, "32"))), 63)
