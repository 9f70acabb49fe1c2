"""Deterministic holdout split for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def held_out(inputs: Sequence[Column | str], one_in: int = 10) -> Column:
    """Flag about one row in ``one_in`` by hashing ``inputs``, so duplicates share a split."""
    return pmod(xxhash64(lit("held out"), *inputs), lit(one_in)) == 0
