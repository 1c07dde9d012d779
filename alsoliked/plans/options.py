"""Configuration for the neighborhood recommender, with its preprocessing and training steps."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alsoliked.functions.measures import MeasureLike, resolve_measure
from alsoliked.functions.scores import ScoreRule, similarity_sum, weighted_mean
from alsoliked.operators.pairs import count_users
from alsoliked.operators.prepare import binarize, clean_ratings, filter_active_users
from alsoliked.operators.sampling import DEFAULT_LIMIT, DEFAULT_SEED, downsample_matrix
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive


@dataclass(frozen=True)
class Options:
    """Training and scoring settings, validated on construction.

    Attributes:
        measure: Name of a built-in similarity measure, or a custom formula.
        boolean: Whether to ignore preference values and score by summing similarities.
        min_preferences: Users with fewer items are excluded from training and recommendations.
        sample_size: Ratings to sample per user and item, for similarities only. None uses all.
        seed: Random seed for sampling.
        threshold: Minimum similarity required to keep an item pair.
        min_support: Minimum number of common users required to keep an item pair.
        n_neighbors: Number of most similar items to keep per item.
        max_preferences: Number of top ratings per user that generate candidates. None uses all.
        min_evidence: Minimum number of contributing ratings required to recommend a candidate.
        n_recommendations: Maximum number of recommendations per user.
    """

    measure: MeasureLike
    boolean: bool = False
    min_preferences: int = 1
    sample_size: int | None = DEFAULT_LIMIT
    seed: int = DEFAULT_SEED
    threshold: float | None = None
    min_support: int = 1
    n_neighbors: int = 100
    max_preferences: int | None = 10
    min_evidence: int = 1
    n_recommendations: int = 10

    def __post_init__(self) -> None:
        resolve_measure(self.measure)
        require_positive(
            min_preferences=self.min_preferences,
            min_support=self.min_support,
            n_neighbors=self.n_neighbors,
            min_evidence=self.min_evidence,
            n_recommendations=self.n_recommendations,
        )
        optional = {
            "sample_size": self.sample_size,
            "max_preferences": self.max_preferences,
        }
        require_positive(
            **{name: limit for name, limit in optional.items() if limit is not None}
        )
        if self.threshold is not None and not math.isfinite(self.threshold):
            raise ValueError(
                f"threshold must be a finite number, got {self.threshold!r}"
            )

    @property
    def score_rule(self) -> ScoreRule:
        """The function that aggregates a candidate's contributions into its score."""
        return score_rule(self.boolean)

    def describe(self) -> dict:
        """Return the settings as a JSON-serializable dict to store alongside the output."""
        return {**vars(self), "measure": resolve_measure(self.measure).name}

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Build the preference matrix from a raw rating log."""
        ratings = binarize(rating_log) if self.boolean else clean_ratings(rating_log)
        if self.min_preferences > 1:
            ratings = filter_active_users(materialize(ratings), self.min_preferences)
        return ratings

    def train(self, ratings: DataFrame, n_users: int | None = None) -> DataFrame:
        """Compute neighbor lists from materialized ratings. ``n_users`` is computed if omitted."""
        user_count = count_users(ratings).scalar() if n_users is None else n_users
        if self.sample_size is not None:
            ratings = materialize(
                downsample_matrix(ratings, self.sample_size, self.seed)
            )
        return nearest_neighbors(
            ratings,
            self.measure,
            self.n_neighbors,
            self.threshold,
            self.min_support,
            user_count,
        )


def score_rule(boolean: bool) -> ScoreRule:
    """Return ``similarity_sum`` for boolean preferences, otherwise ``weighted_mean``."""
    return similarity_sum if boolean else weighted_mean
