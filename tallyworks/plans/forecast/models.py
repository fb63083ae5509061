"""Fitting and tuning one ridge model per target, pooled over all districts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.operators.ridge import sum_moments
from tallyworks.operators.rows import literal_table
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.features import FEATURES
from tallyworks.plans.forecast.panel import SERIES_KEY


class Model(NamedTuple):
    """A ridge model for one target, trained on all complete rows up to and including month number ``origin``."""

    target: str
    origin: int
    alpha: float
    train_rows: int
    intercept: float
    coef: list[float]

    def top_features(self, k: int = 3) -> str:
        """Return the pipe-separated names of the top ``k`` features by absolute coefficient, largest first."""
        ranked = sorted(zip(FEATURES, self.coef), key=lambda pair: -abs(pair[1]))
        return " | ".join(name for name, _ in ranked[:k])


class AlphaTrial(NamedTuple):
    """The validation result for one target and ridge penalty."""

    target: str
    alpha: float
    series_count: int
    loss: float | None
    chosen: bool


def model_table(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Convert models to a DataFrame. The configuration bounds its size, so it is safe to broadcast."""
    schema = "target string, origin int, alpha double, train_rows bigint, intercept double, coef array<double>"
    return literal_table(spark, models, schema)


def coefficient_table(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Convert models to a readable DataFrame with the origin as a date and one column per coefficient."""
    coef_cols = {
        f"coef_{name}": F.col("coef")[index] for index, name in enumerate(FEATURES)
    }
    return (
        model_table(spark, models)
        .withColumns({"origin": month_start(F.col("origin")), **coef_cols})
        .drop("coef")
    )


def trial_table(spark: SparkSession, trials: Iterable[AlphaTrial]) -> DataFrame:
    """Convert tuning trials to a DataFrame."""
    return literal_table(
        spark,
        trials,
        "target string, alpha double, series_count bigint, loss double, chosen boolean",
    )


def top_feature_table(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Return each target's top features, given one model per target."""
    return literal_table(
        spark,
        ((m.target, m.top_features()) for m in models),
        "target string, top_features string",
    )


def fit_models(
    training: DataFrame, origins: Iterable[int], alphas: Sequence[float]
) -> list[Model]:
    """Fit a model for every target, alpha and origin that has training rows, in one pass over the data."""
    origins = sorted(set(origins))
    origin_cases = " ".join(
        f"WHEN month <= {origin} THEN {origin}" for origin in origins
    )
    partial_moments = sum_moments(
        training,
        ["target", F.expr(f"CASE {origin_cases} ELSE {origins[-1] + 1} END")],
        FEATURES,
        "ys",
    )
    models = []
    for target in sorted({target for target, _ in partial_moments}):
        for origin in origins:
            moments_to_origin = [
                partial_moments[key]
                for key in sorted(partial_moments)
                if key[0] == target and key[1] <= origin
            ]
            if moments_to_origin:
                moments = reduce(add, moments_to_origin)
                models += [
                    Model(target, origin, alpha, moments.rows, *moments.ridge(alpha))
                    for alpha in alphas
                ]
    return models


def tune_alphas(
    validation: DataFrame,
    models: Iterable[Model],
    targets: Iterable[str],
    config: ForecastConfig,
) -> list[AlphaTrial]:
    """Evaluate each alpha's model one step ahead on complete, held-out rows, and select the best per target.

    The loss is the mean of the per-series MAEs, so all series carry equal weight. Ties go to the
    smaller alpha; the default alpha is used if nothing can be scored.
    """
    prediction_sql = " + ".join(
        [
            "intercept",
            *(f"coef[{index}] * {name}" for index, name in enumerate(FEATURES)),
        ]
    )
    scores = (
        validation.join(
            F.broadcast(model_table(validation.sparkSession, models)), "target", "left"
        )
        .groupBy(*SERIES_KEY, "alpha")
        .agg(F.expr(f"avg(abs(ys - ({prediction_sql}))) AS error"))
        .groupBy("target", "alpha")
        .agg(F.count("*").alias("series"), F.avg("error").alias("loss"))
        .collect()
    )
    trials = []
    for target in targets:
        target_scores = [row for row in scores if row["target"] == target]
        losses = {
            row["alpha"]: row["loss"]
            for row in target_scores
            if row["loss"] is not None
        }
        best_alpha = min(sorted(losses), key=losses.get, default=config.default_alpha)
        series_count = target_scores[0]["series"] if target_scores else 0
        trials += [
            AlphaTrial(
                target, alpha, series_count, losses.get(alpha), alpha == best_alpha
            )
            for alpha in config.alphas
        ]
    return trials
