"""Detect benchmark contamination in training documents, including edited or paraphrased items.

Uses seed-and-extend: all item n-grams are joined to the documents, then a word-level
Smith-Waterman alignment around the hits scores how much of each item is present. Matching ignores
case, punctuation and whitespace.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cubeloom.llm.batches import to_record_batch, map_slices, pack_binary, text_or_empty
from cubeloom.llm.frames import ID_AND_TEXT_KEYS, text_hash, drop_rejected
from cubeloom.llm.words import Runs, hash_words, hash_ngrams, normalize_text
from cubeloom.operators.joins import skew_aware_join
from cubeloom.workspace import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -1

_MIN_SEED_HITS = 2
_BITMAP_FILTER_WORDS = 1 << 20
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Match thresholds and seed n-gram size for contamination detection.

    An alignment must score at least as high as an exact match of a ``min_similarity`` fraction of
    the item. That word count is clamped between ``fewest_words`` and ``ample_words``, then capped
    at the item length. Every item n-gram of length ``seed_words`` is a seed, regardless of how many
    documents or items contain it.
    """

    min_similarity: float = 0.5
    fewest_words: int = 8
    ample_words: int = 50
    seed_words: int = 3


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (item_id, text) in each document.

    Returns doc_id, item_id, score, similarity (1 for an exact match), and the span
    [start_word, end_word). Ties go to the first match. Every verbatim passage that meets the rule
    is found, as is an edited one that retains two seeds. Documents are matched independently, so
    an item is still detected when it is duplicated across many documents.

    Null and empty texts match nothing, and an item shorter than a seed only matches an entire
    document. Rows with duplicate or null ids are each matched on their own text, and duplicate rows
    produce duplicate matches. Other columns are ignored, and empty input returns no rows.
    """
    return _find_matches(docs, benchmark, rule).drop("text_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return is_contaminated and the best match for each row, breaking ties by lowest item_id."""
    matches = _find_matches(docs, benchmark, rule)
    match = struct("item_id", "similarity", "start_word", "end_word")
    best_match = min_by(match, struct(-col("similarity"), match)).alias("best")
    contaminated = checkpoint(matches.groupBy(*ID_AND_TEXT_KEYS).agg(best_match))
    joined = skew_aware_join(
        docs.select("doc_id", text_hash()), contaminated, ID_AND_TEXT_KEYS, None, "left"
    )
    flagged = joined.select(
        "doc_id", isnotnull("best").alias("is_contaminated"), "best.*"
    )
    return flagged.fillna({"similarity": 0.0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return drop_rejected(docs, _find_matches(docs, benchmark, rule), ID_AND_TEXT_KEYS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Only one row of the scoring matrix is kept. Each cell packs its score into the high bits and its
    start offset into the low bits, so taking the maximum also propagates the start offset.
    """
    score_scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * score_scale)
    row, best = initial_row, initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best // score_scale).argmax())
    return *divmod(int(best[end]), score_scale), end


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = docs.select("doc_id", text_hash(), text_or_empty())
    doc_keys = ID_AND_TEXT_KEYS
    items = checkpoint(_prepare_benchmark_items(benchmark, rule))
    seeds = checkpoint(_extract_seed_ngrams(items))
    hits = checkpoint(
        _find_seed_hits(texts, _build_bitmap_filter(seeds), rule.seed_words)
    )
    candidates = (
        skew_aware_join(hits, seeds, ["gram"], spread_by=doc_keys)
        .groupBy(*doc_keys, "item", "hits_needed")
        .agg(collect_set("position").alias("positions"))
        .where(size("positions") >= col("hits_needed"))
        .drop("hits_needed")
    )
    enriched = skew_aware_join(
        checkpoint(candidates), items.drop("grams"), ["item"], spread_by=doc_keys
    )
    candidate = struct("item_id", "words", "words_needed", "hits_needed", "positions")
    doc_candidates = enriched.groupBy(*doc_keys).agg(
        collect_list(candidate).alias("suspicions")
    )
    texts_to_align = skew_aware_join(texts, checkpoint(doc_candidates), doc_keys, None)
    return map_slices(texts_to_align, _align_batch, from_arrow_schema(_MATCH_SCHEMA))


def _tokenize_batch(batch: pa.RecordBatch) -> Runs:
    return hash_words(normalize_text(batch["text"]))


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def prepare_batch(batch: pa.RecordBatch) -> list:
        words = _tokenize_batch(batch)
        ngrams = hash_ngrams(words, rule.seed_words)
        lengths = words.lengths()
        scaled_lengths = np.ceil(rule.min_similarity * lengths).astype(np.int64)
        min_words = np.minimum(
            scaled_lengths.clip(rule.fewest_words, rule.ample_words), lengths
        )
        min_hits = (min_words - rule.seed_words + 1).clip(1, _MIN_SEED_HITS)
        ngram_lists = pa.ListArray.from_arrays(ngrams.offsets, ngrams.values)
        return [batch["item_id"], pack_binary(*words), ngram_lists, min_words, min_hits]

    schema = "item_id long, words binary, grams array<long>, words_needed long, hits_needed long"
    items = map_slices(
        benchmark.select("item_id", text_or_empty()).distinct(), prepare_batch, schema
    )
    return items.withColumn("item", monotonically_increasing_id())


def _extract_seed_ngrams(items: DataFrame) -> DataFrame:
    """Return each item's distinct n-grams.

    Frequent n-grams are kept because they may be the only seeds left in a widely duplicated copy.
    """
    return items.select(
        explode("grams").alias("gram"), "item", "hits_needed"
    ).distinct()


def _build_bitmap_filter(ngrams: DataFrame) -> Broadcast:
    """Broadcast a fixed-size (8 MiB) n-gram membership bitmap, allowing a few false positives."""
    word_index = pmod(shiftright("gram", 6), lit(_BITMAP_FILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(gram & 63))")
    nonzero_words = (
        ngrams.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(_BITMAP_FILTER_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap)


def _passes(ngrams: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (bitmap[ngrams >> 6 & _BITMAP_FILTER_WORDS - 1] >> (ngrams & 63) & 1).astype(
        bool
    )


def _find_seed_hits(
    texts: DataFrame, bitmap_filter: Broadcast, ngram_size: int
) -> DataFrame:
    def find_batch_hits(batch: pa.RecordBatch) -> list:
        ngrams = hash_ngrams(_tokenize_batch(batch), ngram_size)
        hit_indices = np.flatnonzero(_passes(ngrams.values, bitmap_filter.value))
        row_indices = np.searchsorted(ngrams.offsets, hit_indices, "right") - 1
        key_columns = [batch[key].take(row_indices) for key in ID_AND_TEXT_KEYS]
        return [
            *key_columns,
            ngrams.values[hit_indices],
            hit_indices - ngrams.offsets[row_indices],
        ]

    return map_slices(
        texts, find_batch_hits, "doc_id long, text_hash long, gram long, position long"
    )


def _align_batch(batch: pa.RecordBatch) -> list:
    words, matches = _tokenize_batch(batch), []
    for row, candidates in enumerate(batch["suspicions"]):
        for candidate in candidates.as_py():
            item = np.frombuffer(candidate["words"], np.int64)
            positions = np.sort(candidate["positions"])
            thresholds = candidate["hits_needed"], candidate["words_needed"]
            score, start, end = _find_best_alignment(
                item, words.of(row), positions, *thresholds
            )
            if score >= MATCH * candidate["words_needed"]:
                ids = (
                    *(batch[key][row].as_py() for key in ID_AND_TEXT_KEYS),
                    candidate["item_id"],
                )
                matches.append((*ids, score, score / (MATCH * len(item)), start, end))
    return to_record_batch(matches, _MATCH_SCHEMA).columns


def _find_best_alignment(
    item: np.ndarray,
    doc_words: np.ndarray,
    positions: np.ndarray,
    min_hits: int,
    min_words: int,
) -> tuple[int, int, int]:
    """Return the best alignment across all clusters of seed hits.

    The search radius is the longest span a positive-scoring alignment can cover. Only matching
    words increase the score, so passages with fewer than ``min_words`` of the item's words cannot
    match and are skipped. This prunes most hits on common phrases.
    """
    radius = len(item) * (MATCH - GAP) // -GAP
    best = (0, 0, 0)
    for cluster in np.split(positions, np.flatnonzero(np.diff(positions) > radius) + 1):
        if len(cluster) >= min_hits:
            passage_start = max(0, int(cluster[0]) - radius)
            passage = doc_words[passage_start : cluster[-1] + radius]
            if np.isin(item, passage).sum() < min_words:
                continue
            score, start, end = align(item, passage)
            if score > best[0]:
                best = (score, passage_start + start, passage_start + end)
    return best
