"""The churn model: a class-balanced, L2-penalised logistic regression on standardized features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.logistic import fit_logistic
from tallyworks.operators.ranking import sort_and_number_rows
from tallyworks.operators.rows import literal_table, union_by_name
from tallyworks.plans.churn.features import (
    CATEGORICAL,
    INPUTS,
    NUMERIC,
    has_numeric_inputs,
    fit_encoding,
    with_input_features,
)
from tallyworks.sources.tables import write_table

CHURN_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.7

# ``baseline`` is the log-odds with every categorical input at its baseline level and every numeric input at its mean.
_TERMS_SCHEMA = """
    feature string, column string, level string, mean double, scale double,
    coef double, intercept double, baseline double
"""


@dataclass(frozen=True)
class ChurnModel:
    """A fitted model with one row per feature. Single-class training data yields an empty model that scores no rows."""

    terms: DataFrame

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``churn_prob`` to a batch or streaming DataFrame; null if the model is empty or a numeric input is null.

        Each row needs one lookup per categorical column, so the per-row cost is independent of cardinality.
        Unseen levels are treated as the column's baseline.
        """
        terms = (
            F.expr(f"coalesce({name}_feature.coef * {name}_input, 0D)")
            for name in INPUTS
        )
        probability = 1 / (
            1 + F.exp(-sum(terms, F.col(f"{NUMERIC[0]}_feature.baseline")))
        )
        encoded_df = with_input_features(df, self.terms, "coef", "baseline")
        return encoded_df.select(
            *df.columns, F.when(has_numeric_inputs(), probability).alias("churn_prob")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``churn_prob``, ``predicted`` and ``high_risk``, dropping rows that cannot be scored."""
        probability = F.col("churn_prob")
        scored_df = self.with_probability(df).filter(probability.isNotNull())
        return scored_df.withColumns(
            {
                "predicted": (probability >= CHURN_THRESHOLD).cast("int"),
                "high_risk": probability >= HIGH_RISK_THRESHOLD,
            }
        )

    def effects(self) -> DataFrame:
        """Return the standardized coefficients in ascending order, followed by the intercept."""
        direction = (
            F.when(F.col("coef") > 0, "increases")
            .otherwise("reduces")
            .alias("direction")
        )
        intercept_df = self.terms.limit(1).select(
            F.lit("(intercept)").alias("feature"), F.col("intercept").alias("coef")
        )
        return union_by_name(
            sort_and_number_rows(
                self.terms.select("feature", "coef", direction), ["coef", "feature"]
            ),
            intercept_df,
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        write_table(self.terms, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a saved model from ``path``."""
        return cls(spark.read.schema(_TERMS_SCHEMA).parquet(path))


def train(df: DataFrame, l2_penalty: float = 1.0) -> ChurnModel:
    """Fit the model on the ``train`` split, or on all rows if there is no ``split`` column.

    Minimises the weighted sum of log losses plus ``l2_penalty`` times half the sum of squared coefficients.
    Class weights are balanced. Rows with identical inputs and label are first aggregated into one weighted row.
    Binary features are fitted without centring, which would make them dense and only shifts the intercept.
    """
    spark = df.sparkSession
    is_training = F.col("split") == "train" if "split" in df.columns else F.lit(True)
    encoding = fit_encoding(df, is_training)
    if not (encoding.stayed and encoding.churned):
        return ChurnModel(literal_table(spark, [], _TERMS_SCHEMA))
    train_count = encoding.stayed + encoding.churned
    class_count = F.when(F.col("churn_flag") == 1, float(encoding.churned)).otherwise(
        float(encoding.stayed)
    )
    counts_df = (
        df.filter(is_training).groupBy(*CATEGORICAL, *NUMERIC, "churn_flag").count()
    )
    examples_df = with_input_features(
        counts_df, encoding.features, "id", "varies"
    ).select(
        F.col("churn_flag").alias("label"),
        (F.col("count") * (train_count / 2) / class_count).alias("weight"),
        F.array(
            *(
                F.expr(f"if({name}_feature.varies, {name}_feature.id, NULL)")
                for name in INPUTS
            )
        ).alias("ids"),
        F.array(*(f"{name}_input" for name in INPUTS)).alias("values"),
    )
    centring_offset = (
        F.when(F.col("level").isNull(), 0.0)
        .otherwise(F.col("mean") / F.col("scale"))
        .alias("centring")
    )
    feature_table = (
        encoding.features.select("id", "rows", centring_offset)
        .toArrow()
        .sort_by([("rows", "descending")])
    )
    baseline, coefficients = fit_logistic(
        examples_df, feature_table["id"].to_numpy(), l2_penalty
    )

    intercept = baseline + float(np.dot(coefficients, feature_table["centring"]))
    coefficients_df = broadcast_if_small(
        spark.createDataFrame(
            pa.table({"id": feature_table["id"], "coef": coefficients})
        )
    )
    terms_df = encoding.features.join(coefficients_df, "id").select(
        "feature", "column", "level", "mean", "scale", "coef"
    )
    return ChurnModel(
        terms_df.withColumns(
            {"intercept": F.lit(intercept), "baseline": F.lit(baseline)}
        )
    )
