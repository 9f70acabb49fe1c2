"""Impute missing dimension values from numeric features using Gaussian naive Bayes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cubeloom import settings
from cubeloom.functions.numbers import finite_or_null, zero_if_null
from cubeloom.operators.joins import estimate_size_bytes
from cubeloom.workspace import checkpoint

_SCORES_PER_BATCH = 1 << 14
_MIN_CANDIDATES = 16
_ROWS_PER_MEMBER = 4
_MAX_BATCH_ROWS = 1 << 18
_MIN_BLOCK_BYTES = 4096


def fit_member_profiles(
    rows: DataFrame, dimension: str, features: Sequence[str], is_holdout: Column
) -> DataFrame:
    """Fit a profile for each ``member`` of ``dimension`` in one pass, excluding holdout rows.

    Each profile has a training row count, ``rows``, plus ``mean<i>`` and ``variance<i>`` for
    feature i.
    """
    training_values = [
        when(~is_holdout, finite_or_null(col(name))) for name in features
    ]
    moments = [
        struct(
            count(x).alias("count"),
            finite_or_null(avg(x)).alias("mean"),
            finite_or_null(var_pop(x)).alias("variance"),
        )
        for x in training_values
    ]
    member_stats = checkpoint(
        rows.where(col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(count_if(~is_holdout), array(*moments))
        .toDF("member", "rows", "moments")
    )
    pooled = member_stats.agg(
        *[_pooled_moments(i) for i in range(len(features))]
    ).first()
    smoothed = [
        column
        for i, stats in enumerate(pooled)
        for column in _smoothed_moments(i, stats)
    ]
    return member_stats.select("member", "rows", *smoothed)


def with_predicted_member(
    rows: DataFrame, output_col: str, profiles: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each row's most likely member as ``output_col``; null only if there are no profiles.

    Profiles are split into blocks by estimated size and broadcast, with one pass over the rows
    per block. Missing and non-finite features are ignored, and ties go to the greatest member.
    Members that cannot beat a row's best score are pruned, so rare members add little cost.
    """
    max_block_bytes = max(settings.broadcast_bytes(rows.sparkSession), _MIN_BLOCK_BYTES)
    num_blocks = -(-estimate_size_bytes(profiles) // max_block_bytes)
    schema = (
        StructType()
        .add("score", "double")
        .add("member", profiles.schema["member"].dataType)
    )
    scored = rows.withColumn("_best", lit(None).cast(schema))
    for block_index in range(num_blocks):
        block = profiles.where(pmod(xxhash64("member"), lit(num_blocks)) == block_index)
        best = greatest("_best", _best_member_score(block, features, schema))
        scored = (checkpoint(scored) if block_index else scored).withColumn(
            "_best", best
        )
    return scored.withColumn(output_col, col("_best.member")).drop("_best")


def accuracy(rows: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the number of labelled ``rows`` and the prediction ``accuracy``."""
    is_correct = (col(label_col) == col(prediction_col)).cast("int")
    return rows.agg(count(label_col).alias("rows"), avg(is_correct).alias("accuracy"))


def _pooled_moments(feature_index: int) -> Column:
    """Return a feature's overall mean and pooled within-member variance."""
    stats = col("moments")[feature_index]

    def pool(moment: str) -> Column:
        return finite_or_null(
            try_divide(F.sum(stats["count"] * stats[moment]), F.sum(stats["count"]))
        )

    return struct(pool("mean").alias("mean"), pool("variance").alias("variance"))


def _smoothed_moments(feature_index: int, pooled: Row) -> list[Column]:
    """Return a member's mean and smoothed variance for one feature.

    Smoothing adds one pseudo-observation with the pooled variance, so no variance is 0.
    """
    stats = col("moments")[feature_index]
    sum_of_squares = stats["count"] * zero_if_null(stats["variance"]) + (
        pooled.variance or 1.0
    )
    return [
        coalesce(stats["mean"], lit(pooled.mean or 0.0)).alias(f"mean{feature_index}"),
        (sum_of_squares / (stats["count"] + 1)).alias(f"variance{feature_index}"),
    ]


def _best_member_score(
    profiles: DataFrame, features: Sequence[str], schema: StructType
) -> Column:
    """Return each row's highest log likelihood across ``profiles`` and the matching member."""
    table = profiles.toArrow().sort_by([("member", "descending")])
    if not len(table):
        return lit(None).cast(schema)
    broadcast_model = profiles.sparkSession.sparkContext.broadcast(
        (table["member"].combine_chunks(), _Gaussians.of(table, len(features)))
    )

    @arrow_udf(schema)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        members, gaussians = broadcast_model.value
        for points in _coalesce_batches(
            batches, min(_ROWS_PER_MEMBER * len(members), _MAX_BATCH_ROWS)
        ):
            with np.errstate(all="ignore"):
                scores, indices = _find_best_members(gaussians, points)
            yield pa.StructArray.from_arrays(
                [scores, members.take(indices)], ["score", "member"]
            )

    values = [finite_or_null(col(name)).cast("double") for name in features]
    return predict(
        struct(*[value.alias(f"feature{i}") for i, value in enumerate(values)])
    )


def _coalesce_batches(
    batches: Iterator[pa.StructArray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate batches into arrays of at least ``min_rows`` rows; the last may be smaller.

    Larger batches amortize the cost of ranking all members.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(
            np.column_stack([x.to_numpy(zero_copy_only=False) for x in batch.flatten()])
        )
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


class _Gaussians(NamedTuple):
    """Model parameters: log priors indexed by member, and moments by feature and member."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table, num_features: int) -> "_Gaussians":
        def to_matrix(moment: str) -> np.ndarray:
            return np.array(
                [profiles[f"{moment}{i}"].to_numpy() for i in range(num_features)]
            )

        return cls(
            np.log1p(profiles["rows"].to_numpy()),
            to_matrix("mean"),
            to_matrix("variance"),
        )

    def scores(self, values: Sequence[np.ndarray], members: np.ndarray) -> np.ndarray:
        """Compute log likelihoods, broadcasting each feature's ``values`` against ``members``."""
        scores = self.priors[members]
        for value, means, variances in zip(values, self.means, self.variances):
            variance = variances[members]
            penalty = np.square(value - means[members]) / variance + np.log(variance)
            scores = scores - np.where(np.isnan(penalty), 0, penalty / 2)
        return scores

    def ceilings(self, points: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return an upper bound on each member's score over the bounding box of ``points``.

        All points must have the same missing features.
        """
        feature_ranges = zip(self.means, points.min(axis=0), points.max(axis=0))
        nearest = [
            np.clip(means[members], low, high) for means, low, high in feature_ranges
        ]
        overflowed = np.isinf(self.variances.take(members, axis=1)).any(axis=0)
        return np.where(overflowed, np.inf, self.scores(nearest, members))


def _find_best_members(
    gaussians: _Gaussians, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's highest score and the index of the first member that reaches it.

    Uses branch and bound, giving the same result as exhaustive scoring. Each group of points is
    scored against the members with the highest upper bounds. Points whose result could still
    change are split in two to tighten the bounds, then checked against the remaining members.
    """
    all_members = np.arange(len(gaussians.priors))
    missing = np.isnan(points)
    best_scores = np.full(len(points), -np.inf)
    best_members = np.zeros(len(points), np.int64)
    order = np.lexsort(missing.T)
    by_missingness = np.split(
        order, 1 + np.flatnonzero(np.diff(missing[order], axis=0).any(axis=1))
    )
    stack = [(idx, all_members) for idx in by_missingness if len(idx)]

    def is_better(score: np.ndarray, member: np.ndarray, idx: np.ndarray) -> np.ndarray:
        return (score > best_scores[idx]) | (score == best_scores[idx]) & (
            member < best_members[idx]
        )

    while stack:
        idx, members = stack.pop()
        upper_bounds = gaussians.ceilings(points[idx], members)
        is_candidate = upper_bounds >= best_scores[idx].min()
        if not is_candidate.any():
            continue
        members, upper_bounds = members[is_candidate], upper_bounds[is_candidate]
        top_k = _top_k_mask(
            upper_bounds, max(_MIN_CANDIDATES, _SCORES_PER_BATCH // len(idx))
        )
        scores = gaussians.scores(points[idx].T[:, :, None], members[top_k])
        score, member = scores.max(axis=1), members[top_k][scores.argmax(axis=1)]
        improved = is_better(score, member, idx)
        best_scores[idx[improved]], best_members[idx[improved]] = (
            score[improved],
            member[improved],
        )

        remaining = ~top_k & (upper_bounds >= best_scores[idx].min())
        if remaining.any():
            members, upper_bounds = members[remaining], upper_bounds[remaining]
            top_candidate = members[upper_bounds.argmax()]
            idx = idx[is_better(upper_bounds.max(), top_candidate, idx)]
            scaled = points[idx] / np.sqrt(gaussians.variances[:, top_candidate])
            stack += [(idx[half], members) for half in _split_at_midpoint(scaled)]
    return best_scores, best_members


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting up to ``k`` of the highest values, breaking ties by lowest index."""
    cutoff_index = max(len(values) - k, 0)
    threshold = np.partition(values, cutoff_index)[cutoff_index]
    mask = values > threshold
    mask[np.flatnonzero(values == threshold)[: k - mask.sum()]] = True
    return mask


def _split_at_midpoint(points: np.ndarray) -> list[np.ndarray]:
    """Split point indices at the midpoint of the feature with the widest range.

    Unlike the median, the midpoint separates outliers, which have many candidate members, from
    the bulk of the points.
    """
    if not len(points):
        return []
    widest_feature = points[:, np.nan_to_num(np.ptp(points, axis=0)).argmax()]
    is_low = widest_feature < widest_feature.min() / 2 + widest_feature.max() / 2
    return [np.flatnonzero(mask) for mask in (is_low, ~is_low) if mask.any()]
