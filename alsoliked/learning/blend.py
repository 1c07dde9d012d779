"""A least-squares blend of the neighborhood prediction with user and item means."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.operators.groups import lookup_join
from alsoliked.operators.prediction import predict_ratings
from alsoliked.operators.prepare import mean_ratings
from alsoliked.sources.store import TableStore

FEATURES = ("user_mean", "item_mean", "neighbor_prediction")

# Singular values of the covariance matrix below this fraction of the largest are treated as zero.
_MIN_VARIANCE_RATIO = 1e-12


@dataclass(frozen=True)
class Blend:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the blended prediction as an expression over the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def save(self, store: TableStore) -> None:
        """Save the coefficients as the single-row table ``blend``."""
        coefficients = {"intercept": self.intercept, **self.weights}
        columns = (F.lit(value).alias(name) for name, value in coefficients.items())
        store.replace("blend", store.spark.range(1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, store: TableStore) -> "Blend":
        """Load the coefficients from the ``blend`` table."""
        coefficients = store.read("blend").first().asDict()
        return cls(coefficients.pop("intercept"), coefficients)


def add_blend_features(
    pairs: DataFrame, ratings: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Add feature columns to distinct user-item pairs, filling nulls with the global mean."""
    df = predict_ratings(pairs, ratings, neighbors)
    df = df.withColumnRenamed("prediction", "neighbor_prediction")
    for key, feature in (("user_id", "user_mean"), ("item_id", "item_mean")):
        df = lookup_join(df, mean_ratings(ratings, key, feature), key, "left")
    global_mean = ratings.agg(F.avg("rating")).scalar()
    features = (F.coalesce(name, global_mean).alias(name) for name in FEATURES)
    return df.select(*pairs.columns, *features)


def fit_blend(examples: DataFrame) -> Blend:
    """Fit a least-squares model of ``rating`` from covariances computed in one pass.

    Constant or duplicate features are handled by choosing the minimum-norm solution.
    """
    columns = (*FEATURES, "rating")
    means, covariances = examples.agg(
        F.array(*(F.zeroifnull(F.avg(name)) for name in columns)),
        F.array(*(F.zeroifnull(F.covar_pop(a, b)) for a in FEATURES for b in columns)),
    ).first()
    cov_matrix = np.reshape(covariances, (len(FEATURES), len(columns)))
    weights = np.linalg.lstsq(
        cov_matrix[:, :-1], cov_matrix[:, -1], rcond=_MIN_VARIANCE_RATIO
    )[0]
    intercept = means[-1] - weights @ means[:-1]
    return Blend(float(intercept), dict(zip(FEATURES, weights.tolist(), strict=True)))
