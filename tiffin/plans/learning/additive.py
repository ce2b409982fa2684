"""Additive models for high-cardinality categorical features.

A prediction is an intercept plus one effect per factor, such as restaurant or courier. Training
uses coordinate descent, with one damped Newton step per factor per iteration, until convergence.
Effects with less data are shrunk more strongly towards zero. The shrinkage strength is estimated
from the data, so there are no hyperparameters to tune. Unseen levels have zero effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import broadcast_if_few_rows, lookup_join
from tiffin.storage.scratch import checkpoint

# The fit has converged when no factor's step reduces the remaining loss by more than this fraction.
_CONVERGENCE_TOLERANCE = 0.001
# Shrinkage is estimated for this many iterations and then fixed, which makes the problem convex.
_ESTIMATION_ITERATIONS = 2
# Floating-point sums are order-dependent, so round predictions to keep reruns reproducible.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts a numeric value or, if ``binary``, a probability from additive log-odds effects."""

    base: float
    effects: Mapping[str, DataFrame]
    binary: bool

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction as the column ``name``."""
        scored = df.withColumn("_score", F.lit(self.base))
        for factor, effects in self.effects.items():
            scored = lookup_join(scored, effects, [factor])
            scored = scored.withColumn(
                "_score", F.expr("_score + nvl(_effect, 0)")
            ).drop("_effect")
        return scored.withColumn(
            name, F.round(_inverse_link(self.binary), _ROUNDING_DIGITS)
        ).drop("_score")


def fit(
    train_df: DataFrame,
    label: Column,
    factors: Sequence[str],
    binary: bool = False,
    outlier: float = inf,
) -> AdditiveModel | None:
    """Fit an effect for every level of ``factors``.

    Return ``None`` if there are no training rows or a binary label has only one class. ``outlier``
    is the Huber loss threshold: larger residuals have the same influence as one of that size.
    """
    df = train_df.select(*factors, label.cast("double").alias("_label"))
    mean = df.agg(F.avg("_label")).first()[0]
    if mean is None or (binary and mean in (0, 1)):
        return None
    intercept = log(mean / (1 - mean)) if binary else mean
    states = [_Factor(name, binary, outlier) for name in factors]
    df = df.withColumns(
        {"_score": F.lit(intercept), **{state.own: F.lit(0.0) for state in states}}
    )
    for iteration in count():
        for state in states:
            df = state.step(df, estimate=iteration < _ESTIMATION_ITERATIONS)
        if all(state.settled for state in states):
            return AdditiveModel(
                intercept, {state.name: state.effects for state in states}, binary
            )
        df = checkpoint(df)


def _inverse_link(binary: bool) -> Column:
    return F.expr("1 / (1 + exp(-_score))" if binary else "_score")


class _Factor:
    """Training state for one factor. ``own`` names the column holding its current effect."""

    def __init__(self, name: str, binary: bool, outlier: float) -> None:
        self.name, self.own = name, f"_effect_of_{name}"
        self.effects: DataFrame | None = None
        self.settled = False
        self._binary = binary
        self._outlier = outlier
        self._shrinkage = inf

    def step(self, df: DataFrame, estimate: bool) -> DataFrame:
        """Take one Newton step with the other factors held fixed, and update the scores."""
        level_stats = checkpoint(self._totals(df))
        if estimate:
            self._shrinkage = _shrinkage(level_stats)
        target_effect = F.zeroifnull(
            F.try_divide("signal", F.col("weight") + self._shrinkage)
        )
        step = target_effect - F.col("effect")
        if self._binary:
            # Damp the update, since a large Newton step on log-odds overshoots.
            step = F.signum(step) * F.log1p(F.abs(step))
        metrics = (
            F.count("*"),
            F.sum(F.col("weight") * step * step),
            F.sum("squared_error"),
        )
        level_count, gain, loss = level_stats.agg(*metrics).first()
        self.settled = (gain or 0) <= _CONVERGENCE_TOLERANCE * (
            loss or 0
        ) + 10**-_ROUNDING_DIGITS
        effects = level_stats.select(
            self.name, (F.col("effect") + step).alias("_effect")
        )
        self.effects = broadcast_if_few_rows(effects, level_count)
        effect = F.zeroifnull("_effect")
        updates = {
            "_score": F.col("_score") - F.col(self.own) + effect,
            self.own: effect,
        }
        return (
            lookup_join(df, self.effects, [self.name])
            .withColumns(updates)
            .drop("_effect")
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        """Aggregate per level; ``signal`` is the partial residual, excluding this factor."""
        prediction = _inverse_link(self._binary)
        residual = F.col("_label") - prediction
        huber_weight = 1 / F.greatest(F.abs(residual) / self._outlier, F.lit(1.0))
        error = huber_weight * residual
        weight = (
            huber_weight * prediction * (1 - prediction)
            if self._binary
            else huber_weight
        )
        partial_residual = error + weight * F.col(self.own)
        return (
            df.dropna(subset=[self.name])
            .groupBy(self.name)
            .agg(
                F.max(self.own).alias("effect"),
                F.sum(weight).alias("weight"),
                F.sum(partial_residual).alias("signal"),
                F.sum(partial_residual * partial_residual).alias("squared_signal"),
                F.sum(error * error).alias("squared_error"),
            )
        )


def _shrinkage(level_stats: DataFrame) -> float:
    """Estimate shrinkage as the ratio of noise variance to true effect variance.

    Residuals within a level covary only through its true effect, which gives the effect variance.
    Levels contribute by weight, not squared weight, so that one very large level cannot dominate.
    """
    noise_variance, effect_variance = level_stats.selectExpr(
        "try_divide(sum(squared_error), sum(weight))",
        "try_divide(sum((signal * signal - squared_signal) / (weight + 1)), "
        "sum(weight * weight / (weight + 1)))",
    ).first()
    return (
        noise_variance / effect_variance
        if effect_variance and effect_variance > 0
        else inf
    )
