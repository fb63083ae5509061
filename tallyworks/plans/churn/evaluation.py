"""Evaluation metrics and revenue-at-risk estimates for the churn model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_ratio
from tallyworks.operators import metrics
from tallyworks.operators.rows import explode_variants, cross_join_summaries
from tallyworks.plans.churn import features
from tallyworks.plans.churn.model import ChurnModel, train
from tallyworks.plans.churn.profile import DIMENSIONS

CLASS_NAMES = ("Stayed", "Churned")
BILLING_MONTHS = 12


def _annual_revenue(monthly_charges: Column) -> Column:
    return F.coalesce(F.sum(monthly_charges) * BILLING_MONTHS, F.lit(0)).cast("double")


def _risk_aggregates() -> list[Column]:
    return [
        F.count_if("high_risk").alias("high_risk_customers"),
        _annual_revenue(F.when(F.col("high_risk"), F.col("monthly_charges"))).alias(
            "revenue_at_risk"
        ),
    ]


def _rank_by_churn_prob(scores_df: DataFrame) -> DataFrame:
    return metrics.rank_by_score(scores_df, "churn_prob", "churn_flag", "subscriber_id")


def train_and_test(df: DataFrame) -> tuple[ChurnModel, DataFrame]:
    """Fit the model on the training split and return it with its scores on the held-out test split."""
    split_df = features.with_split(df)
    model = train(split_df)
    scores_df = model.score(split_df.filter(F.col("split") == "test"))
    output_cols = [
        "subscriber_id",
        "churn_flag",
        "monthly_charges",
        "churn_prob",
        "predicted",
        "high_risk",
    ]
    return model, scores_df.select(output_cols)


def feature_auc(df: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each feature. Values below 0.5 indicate a negative association with churn.

    The AUC of a binary feature follows from its per-class counts, so only numeric features need ranking.
    """
    encoding = features.fit_encoding(df)
    positives, negatives = (
        F.lit(count).cast("long") for count in (encoding.churned, encoding.stayed)
    )
    tpr_minus_fpr = safe_ratio(F.col("churned"), positives) - safe_ratio(
        F.col("rows") - F.col("churned"), negatives
    )
    binary_auc_df = encoding.features.filter(F.col("level").isNotNull()).select(
        "feature", positives, negatives, (1 + tpr_minus_fpr) / 2
    )
    numeric_values = explode_variants(
        {"feature": name, "value": F.col(name).cast("double")}
        for name in features.NUMERIC
    )
    return metrics.roc_auc(
        df.select("churn_flag", numeric_values), "value", "churn_flag", by=["feature"]
    ).union(binary_auc_df)


def classification_report(scores_df: DataFrame) -> DataFrame:
    """Compute the precision, recall and F1 of the predictions."""
    return metrics.classification_report(
        scores_df, "predicted", "churn_flag", CLASS_NAMES
    )


def lift_table(
    scores_df: DataFrame, percents: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Compute the lift and churners reached when targeting each top percentage of subscribers by churn risk."""
    return metrics.lift_table(
        _rank_by_churn_prob(scores_df), "churn_flag", percents
    ).withColumnRenamed("positives", "churners")


def calibration_table(
    scores_df: DataFrame, churn_rate: Column, bands: int = 10
) -> DataFrame:
    """Compute the mean score and the expected and observed churn rates for each non-empty score band.

    The model uses balanced class weights, so its scores assume a 50% churn prior. Multiplying its odds by those of
    the true ``churn_rate``, which the stratified split preserves, gives an ``expected_rate`` suitable for budgeting.
    """
    score = F.col("churn_prob")
    calibrated_prob = safe_ratio(
        score * churn_rate, score * churn_rate + (1 - score) * (1 - churn_rate)
    )
    band = F.least(F.floor(score * bands), F.lit(bands - 1))
    binned_df = scores_df.filter(score.isNotNull()).withColumns(
        {
            "score_from": band / bands,
            "score_to": (band + 1) / bands,
            "expected": calibrated_prob,
        }
    )
    return binned_df.groupBy("score_from", "score_to").agg(
        F.count("*").alias("customers"),
        F.avg(score).alias("mean_score"),
        F.avg("expected").alias("expected_rate"),
        F.avg("churn_flag").alias("observed_rate"),
    )


def revenue_at_risk(scores_df: DataFrame, by: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Compute each group's annual revenue and the portion from high-risk subscribers, not weighted by probability."""
    revenue = _annual_revenue(F.col("monthly_charges")).alias("annual_revenue")
    return scores_df.groupBy(*by).agg(
        F.count("*").alias("customers"), revenue, *_risk_aggregates()
    )


def findings(clean_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return a one-row summary of churn across all cleaned subscribers, plus test-set metrics and revenue at risk."""
    test_count = F.ceil(
        F.count_if(features.has_numeric_inputs()) * features.TEST_SHARE
    ).alias("test_customers")
    ranked_df = _rank_by_churn_prob(scores_df)
    return cross_join_summaries(
        clean_df.agg(
            F.count("*").alias("customers"),
            F.avg("churn_flag").alias("churn_rate"),
            test_count,
        ),
        metrics.ranked_auc(ranked_df, "churn_prob", "churn_flag").toDF("test_auc"),
        metrics.lift_table(ranked_df, "churn_flag", [20]).select(
            F.col("lift").alias("top20_lift")
        ),
        scores_df.agg(*_risk_aggregates()),
    )
