"""Control over how often a costly expression is evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that later filters do not each get a copy of it."""
    return rows.select("*", explode(array(value)).alias(name))
