"""A rating predictor that combines biases with latent factors fitted to their residuals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.vectors import dot
from alsoliked.learning.biases import Biases, fit_biases
from alsoliked.learning.factors import Factors, FactorSettings, fit_factors
from alsoliked.operators.groups import lookup_join
from alsoliked.operators.prepare import PAIR
from alsoliked.sources.scratch import materialize
from alsoliked.sources.store import TableStore

RATING_SCALE = (0.5, 5.0)

# Tuned on validation error, holding out one eighth of the training ratings.
RESIDUAL_FACTOR_SETTINGS = FactorSettings(rank=8, iterations=5, regularization=0.2)

# A few iterations are enough because the factors absorb any remaining bias.
_BIAS_ITERATIONS = 3


@dataclass(frozen=True)
class RatingModel:
    """A fitted model and the rating scale that its predictions are clipped to."""

    biases: Biases
    factors: Factors
    scale: tuple[float, float]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: FactorSettings = RESIDUAL_FACTOR_SETTINGS,
        scale: tuple[float, float] = RATING_SCALE,
    ) -> "RatingModel":
        """Train on all ratings, clipping out-of-range values to ``scale``."""
        clipped = ratings.select(
            *PAIR, _clip_to_scale(F.col("rating"), scale).alias("rating")
        )
        biases = fit_biases(clipped, _BIAS_ITERATIONS)
        residual = (F.col("rating") - F.col("baseline")).alias("rating")
        residuals = materialize(biases.with_baseline(clipped).select(*PAIR, residual))
        return cls(biases, fit_factors(residuals, settings), scale)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known`` and ``prediction`` columns. Unknown users and items also get predictions."""
        joined = self.biases.with_baseline(pairs)
        for key, factors in (
            ("user_id", self.factors.users),
            ("item_id", self.factors.items),
        ):
            joined = lookup_join(
                joined, factors.toDF(key, f"_{key}_factors"), key, "left"
            )
        interaction = F.zeroifnull(dot("_user_id_factors", "_item_id_factors"))
        prediction = _clip_to_scale(F.col("baseline") + interaction, self.scale).alias(
            "prediction"
        )
        return joined.select(*pairs.columns, "known", prediction)

    def save(self, store: TableStore) -> None:
        """Save the model as a single store version."""
        with store.transaction() as tables:
            tables.properties.update(
                global_mean=self.biases.global_mean, scale=self.scale
            )
            tables.replace("user_biases", self.biases.users)
            tables.replace("item_biases", self.biases.items)
            self.factors.save(tables)

    @classmethod
    def load(cls, store: TableStore) -> "RatingModel":
        """Read the latest stored model."""
        tables = store.snapshot()
        user_biases = tables.read("user_biases")
        item_biases = tables.read("item_biases")
        biases = Biases(tables.properties["global_mean"], user_biases, item_biases)
        return cls(biases, Factors.load(tables), tuple(tables.properties["scale"]))


def _clip_to_scale(value: Column, scale: tuple[float, float]) -> Column:
    min_rating, max_rating = scale
    return F.least(F.greatest(value, F.lit(min_rating)), F.lit(max_rating))
