"""Toxicity severity scoring using ordinal regression on word and stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from cubeloom.llm.batches import (
    map_slices,
    lookup_indices,
    slice_batches,
    text_or_empty,
    use_small_batches,
)
from cubeloom.llm.ordinal import SparseRows, fit_ordinal
from cubeloom.llm.words import (
    Runs,
    dictionary_encode_words,
    distinct,
    hash_strings,
    normalize_text,
)
from cubeloom.workspace import checkpoint

_STEM_LENGTH = 5

# Minimum ratio of a feature's frequency in toxic examples to its frequency in non-toxic ones.
_MIN_LIFT = 2


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: feature hashes, shared weights and thresholds between ascending grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Score the full text of each row in ``docs`` (doc_id, text).

        Returns doc_id, is_toxic (probability of at least ``cutoff``), toxic_probability (of a grade
        above 0), expected_severity and the median grade. Null text is treated as empty and gets the
        minimum score. Rows are scored independently, so duplicates and null ids are preserved.
        Other columns are ignored, and empty input produces an empty result.
        """
        latent = col("latent")
        steps = list(zip(np.diff(self.grades).tolist(), self.thresholds.tolist()))
        min_grade = lit(int(self.grades[0]))
        expected = sum(
            (step * _sigmoid(latent - bound) for step, bound in steps), min_grade * 1.0
        )
        median = sum(
            (step * (latent >= bound).cast("int") for step, bound in steps), min_grade
        )
        probability = self._toxic_probability(latent)
        return docs.select("doc_id", self._latent(docs).alias("latent")).select(
            "doc_id",
            (probability >= cutoff).alias("is_toxic"),
            probability.alias("toxic_probability"),
            expected.alias("expected_severity"),
            median.alias("grade"),
        )

    def drop_toxic(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Filter out rows that ``score`` flags as toxic. Keeps all columns and does not shuffle."""
        return docs.where(self._toxic_probability(self._latent(docs)) < cutoff)

    def _toxic_probability(self, latent: Column) -> Column:
        num_nontoxic_grades = int((self.grades <= 0).sum())
        if num_nontoxic_grades in (0, len(self.grades)):
            return lit(0.0 if num_nontoxic_grades else 1.0)
        return _sigmoid(latent - float(self.thresholds[num_nontoxic_grades - 1]))

    def _latent(self, docs: DataFrame) -> Column:
        use_small_batches(docs.sparkSession)
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def latent_severity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})], "text")
            scores = [
                _build_feature_matrix(batch["text"], features).times(weights)
                for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return latent_severity(text_or_empty())


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 4096,
    split_worst: bool = False,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model on ``labels`` (doc_id, grade), where grades are integers and 0 is non-toxic.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents and the
    ``max_features`` features most strongly associated with toxicity. With ``split_worst``, the
    highest grade is split in two at its median toxicity score, which turns binary labels into
    non-toxic, mild and severe.

    Labels with nulls or no matching document are ignored, and each document takes its highest
    label. With a single grade, the model always predicts that grade; with no labels, it predicts 0.
    """
    labelled = labels.select("doc_id", col("grade").cast("int")).dropna()
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "semi")
    labelled = checkpoint(labelled.groupBy("doc_id").agg(F.max("grade").alias("grade")))
    # Downsample first so that the final limit, which runs in one task, doesn't read every label.
    id_hash = xxhash64("doc_id", lit(seed))
    stride = labelled.count() // (4 * max_examples) + 1
    sampled = checkpoint(
        labelled.where(id_hash % stride == 0).orderBy(id_hash).limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty()).join(broadcast(sampled), "doc_id")
    examples = checkpoint(
        examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )

    features = _select_features(examples, sampled, max_features)
    matrix, grades = _collect_examples(examples, features)
    if split_worst and grades.max(initial=0) > 0:
        grades = _split_highest_grade(matrix, grades)
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(matrix, levels)
    unique_grades = unique_grades if len(unique_grades) else np.zeros(1, int)
    return SeverityModel(
        features[weights > 0], weights[weights > 0], thresholds, unique_grades
    )


def _extract_features(texts: pa.Array) -> Runs:
    """Return a word hash and a stem hash for each word, so inflected forms share a feature."""
    words, vocabulary = dictionary_encode_words(normalize_text(texts))
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    hash_pairs = np.stack([hash_strings(vocabulary), stem_hashes], axis=1)
    return Runs(hash_pairs.take(words.values, axis=0).ravel(), 2 * words.offsets)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix of log(1 + count), with a row per text and a column per feature."""
    hashes = _extract_features(texts)
    columns = lookup_indices(hashes.values, features)
    matched = Runs(columns, hashes.offsets).where(columns >= 0)
    coords, counts = np.unique(
        matched.owners() << 32 | matched.values, return_counts=True
    )
    return SparseRows(
        coords >> 32, coords % 2**32, np.log1p(counts), (len(texts), len(features))
    )


def _select_features(examples: DataFrame, grades: DataFrame, limit: int) -> np.ndarray:
    """Select features overrepresented in toxic examples, ordered by descending G statistic.

    There is no significance cutoff. With few labels, most toxic words in a low-resource language
    appear only once or twice, so uninformative features are left for the lasso penalty to remove.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> list:
        doc_features = distinct(_extract_features(batch["text"]))
        features, doc_freq = np.unique(doc_features.values, return_counts=True)
        toxic_features = doc_features.values[
            np.repeat(batch["grade"].to_numpy() > 0, doc_features.lengths())
        ]
        toxic_freq = np.bincount(
            np.searchsorted(features, toxic_features), minlength=len(features)
        )
        return [features, doc_freq, toxic_freq]

    num_docs, num_toxic = grades.agg(F.count("*"), count_if(col("grade") > 0)).first()
    counts = map_slices(
        examples, count_doc_frequencies, "feature long, holders long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        *[F.sum(x).alias(x) for x in ("holders", "toxic")]
    )
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    split_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    g_statistic = 2 * (split_loglik - _log_likelihood(lit(num_toxic), lit(num_docs)))
    has_min_lift = (
        toxic_freq * (num_docs - num_toxic)
        >= _MIN_LIFT * (doc_freq - toxic_freq) * num_toxic
    )
    candidates = counts.where(has_min_lift & (g_statistic > 0))
    return (
        candidates.orderBy(g_statistic.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def term(count: Column) -> Column:
        return when(count > 0, count * log(try_divide(count, trials))).otherwise(0.0)

    return term(successes) + term(trials - successes)


def _collect_examples(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def encode(batch: pa.RecordBatch) -> list:
        matrix = _build_feature_matrix(batch["text"], features)
        offsets = np.searchsorted(matrix.rows, np.arange(batch.num_rows + 1))
        entries = (matrix.columns.astype(np.int32), matrix.values.astype(np.float32))
        list_arrays = [pa.ListArray.from_arrays(offsets, array) for array in entries]
        return [batch["doc_id"], batch["grade"], *list_arrays]

    schema = "doc_id long, grade int, columns array<int>, values array<float>"
    table = map_slices(examples, encode, schema).toArrow().sort_by("doc_id")
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseRows(rows, columns, values, (len(table), len(features))),
        table["grade"].to_numpy(),
    )


def _split_highest_grade(matrix: SparseRows, grades: np.ndarray) -> np.ndarray:
    scores = matrix.times(fit_ordinal(matrix, (grades > 0).astype(int))[0])
    is_highest = grades == grades.max()
    return grades + (is_highest & (scores > np.median(scores[is_highest])))


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))
