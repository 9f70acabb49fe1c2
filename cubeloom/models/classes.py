"""Derive a low-cardinality dimension from continuous features using k-means clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    floor,
    lit,
    nvl,
    stddev_pop,
    when,
)

from cubeloom.functions.numbers import finite_or_null
from cubeloom.functions.predicates import all_of
from cubeloom.sources.folder import Folder
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import checkpoint

# Grid bins per standard deviation, used to pre-aggregate points before clustering.
GRID_STEPS = 10

_MODEL_SCHEMA = (
    "features array<string>, means array<double>, spreads array<double>, "
    "centres array<array<double>>"
)


@dataclass(frozen=True)
class Classes:
    """K-means cluster centres in standardised feature space."""

    features: Sequence[str]
    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], count: int, seed: int = 1
    ) -> "Classes":
        """Fit up to ``count`` clusters on the rows whose ``features`` are all finite.

        The input is scanned twice regardless of the number of iterations. K-means runs on a
        weighted grid whose size depends on the spread of the points rather than the row count.
        """
        points = df.where(has_finite_features(features))
        means, stddevs = points.agg(
            array(*[nvl(finite_or_null(avg(name)), lit(0.0)) for name in features]),
            array(*[_stddev_or_zero(name) for name in features]),
        ).first()
        scaled = cls(features, means, stddevs).standardised()
        bins = [
            floor(value * GRID_STEPS).alias(f"_step{i}")
            for i, value in enumerate(scaled)
        ]
        grid = points.groupBy(*bins).agg(
            F.count("*").alias("weight"), array(*map(avg, scaled)).alias("point")
        )
        grid = checkpoint(
            grid.select("weight", array_to_vector("point").alias("features"))
        )
        if grid.isEmpty():
            return cls(features, means, stddevs)
        model = KMeans(
            k=count, weightCol="weight", seed=seed, maxIter=50, tol=5e-3
        ).fit(grid)
        return cls(
            features, means, stddevs, sorted(x.tolist() for x in model.clusterCenters())
        )

    @classmethod
    def load(cls, folder: Folder) -> "Classes":
        """Load a model saved by ``store``."""
        return cls(**folder.read().first().asDict())

    def store(self, folder: Folder) -> None:
        """Save the model so that new rows can be assigned to the same clusters."""
        row = (self.features, self.means, self.spreads, self.centres)
        folder.create(create_local_dataframe(folder.spark, [row], _MODEL_SCHEMA))

    def standardised(self) -> list[Column]:
        """Scale the features to zero mean and unit variance; constant features become 0."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.spreads)
        ]

    def nearest(self) -> Column:
        """Return the index of the nearest cluster, or null if any feature is not finite."""
        if not self.centres:
            return lit(None).cast("int")
        point = self.standardised()
        distances = array(
            *[
                sum((x - c) * (x - c) for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        cluster_index = array_position(distances, array_min(distances)) - 1
        return when(has_finite_features(self.features), cluster_index.cast("int"))


def has_finite_features(features: Sequence[str]) -> Column:
    """Check whether every feature is a finite number."""
    return all_of(*[finite_or_null(col(name)).isNotNull() for name in features])


def _stddev_or_zero(name: str) -> Column:
    stddev = when(F.min(name) < F.max(name), finite_or_null(stddev_pop(name)))
    return nvl(stddev, lit(0.0))
