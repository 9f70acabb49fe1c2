"""Queries that run each corpus operator with production settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from cubeloom.llm import warc
from cubeloom.llm.decontamination import flag_contaminated
from cubeloom.llm.html_text import extract_main_text
from cubeloom.llm.jaccard import find_near_duplicate_groups
from cubeloom.llm.mixing import MixResult, cycling_weights, mix_sources
from cubeloom.llm.neighbours import HashIndex, VectorStore
from cubeloom.llm.packing import pack_documents, write_packs
from cubeloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from cubeloom.llm.sharding import shard_documents
from cubeloom.llm.toxicity import SeverityModel, fit_severity
from cubeloom.workspace import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_rank_file(tokenizer_dir: str | None = None) -> Path:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model (harmless, mild, severe) from the documents' binary labels."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity(
        read_table(spark, data_dir, "documents"), labels, split_worst=True
    )


def build_source_mix(docs: DataFrame) -> MixResult:
    """Mix sources to the corpus's word count, with cycling weights 1, 2, 3 and at most 3 epochs."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS), max_epochs=3)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern findings.

    The span of a pattern finding is its whole match, so an assignment starts at its name.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    pattern_findings = F.filter("findings", lambda x: ~x["confirmed"])
    return scan_secrets(
        read_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *[count_findings(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        (size("findings") - size(pattern_findings)).cast("long").alias("n_confirmed"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the source mix takes from each document."""
    return build_source_mix(read_table(spark, data_dir, "documents")).usage()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating duplicate texts."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return train_severity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, duplicates as revisits, then read back and summarise each record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.summarize_records(warc.read_chunks(spark, archive_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into rows of 2,048 token ids, write them and return the stored rows."""
    packs = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_rank_file()
    )
    return write_packs(packs, new_scratch_path(spark, "packs"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all vectors for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return HashIndex.tune(VectorStore.of(vectors), queries, NUM_NEIGHBOURS).search(
        queries
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))
