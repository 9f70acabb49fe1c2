"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cubeloom.llm.batches import arrow_schema, to_record_batch

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size draw region component_id copies item pool shard latent _salt _other_doc_id"


def make_dataframe(
    spark: SparkSession,
    rows,
    schema: str = "doc_id long, text string",
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    table = pa.Table.from_batches([to_record_batch(list(rows), arrow_schema(schema))])
    return spark.createDataFrame(table, schema).repartition(partitions)


def with_conflicting_columns(df: DataFrame, extra_cols: str = "") -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in f"{CONFLICTING_COLUMNS} {extra_cols}".split()}
    )


def words(seed, num_words: int) -> list[str]:
    """Generate random pseudo-words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=6)) for _ in range(num_words)
    ]


def generate_text(seed, num_words: int) -> str:
    """Generate a space-separated string of random pseudo-words."""
    return " ".join(words(seed, num_words))


def edited(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens, rng = text.split(), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(f"edit{seed}", num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
