"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is written to Parquet and read back, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.llm.decontamination import drop_contaminated
from cubeloom.llm.jaccard import drop_near_duplicates
from cubeloom.llm.packing import pack_documents
from cubeloom.llm.queries import (
    resolve_rank_file,
    read_table,
    train_severity_model,
    build_source_mix,
)
from cubeloom.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels; keep null or empty text."""
    return train_severity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group, and all rows with no words or no id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero to three times."""
    return build_source_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents, including repeats, and pack the token ids into sequences."""
    return pack_documents(docs, resolve_rank_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage writes to a new subfolder of ``output``, which defaults to a shared scratch path.
    Every stage except the last preserves the input columns, including any extra ones. Empty input
    produces empty output.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
