"""An additive model over categorical factors: an overall mean plus one learned effect per factor.

Training rows are aggregated once into cells, one per combination of levels, and the model is fitted on those. Effects
with few supporting rows are shrunk towards 0, and unseen levels have an effect of 0.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.skew import null_safe_join, lookup_join
from tripmart.scratch import materialize


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``factors`` holds each factor's level expression, and ``effects`` its effect lookup table."""

    mean: float
    factors: Mapping[str, Column]
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        predictions_df = df.withColumns(
            {**self.factors, "prediction": F.lit(self.mean)}
        )
        for name, effects_df in self.effects.items():
            predictions_df = _add_effect(
                lookup_join(predictions_df, effects_df, [name], "left")
            )
        return predictions_df.drop(*self.factors)


def _add_effect(joined_df: DataFrame) -> DataFrame:
    return joined_df.withColumn(
        "prediction", F.expr("prediction + zeroifnull(effect)")
    ).drop("effect")


def fit_effects(
    df: DataFrame, target: Column, factors: Mapping[str, Column], prior_rows: float
) -> EffectsModel:
    """Fit the factors sequentially, each on the residuals of the previous ones.

    A level's effect is its mean residual, smoothed with ``prior_rows`` pseudo-observations whose residual is 0.
    """
    levels = (level.alias(name) for name, level in factors.items())
    cells_df = materialize(
        df.groupBy(*levels).agg(
            F.count("*").alias("rows"), F.sum(target).alias("total")
        ),
        "cells",
    )
    mean = cells_df.selectExpr("sum(total) / sum(rows)").first()[0] or 0.0
    fitted_df = cells_df.withColumn("prediction", F.lit(mean))
    effects = {}
    effect = F.expr("sum(total - rows * prediction)") / (F.sum("rows") + prior_rows)
    for name in factors:
        effects[name] = materialize(
            fitted_df.groupBy(name).agg(effect.alias("effect")), "effects"
        )
        fitted_df = _add_effect(
            null_safe_join(fitted_df, effects[name], [name], "left")
        )
    return EffectsModel(mean, factors, effects)
