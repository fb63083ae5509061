"""Churn queries over a directory of raw tables. Queries that write output use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.churn import evaluation, jobs, profile
from tallyworks.plans.churn.features import (
    feature_values,
    fit_encoding,
    select_model_rows,
    with_split,
)
from tallyworks.plans.churn.model import train
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import read_table


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def churn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribers with valid total charges, along with their churn label."""
    clean_df = profile.clean_subscribers(_read_subscribers(spark, data_dir))
    return clean_df.select(
        "subscriber_id",
        "tenure",
        "contract",
        "monthly_charges",
        "total_charges",
        "churn_flag",
    )


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates overall and by contract, internet service and payment method."""
    return profile.rates(profile.clean_subscribers(_read_subscribers(spark, data_dir)))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates by tenure band."""
    return profile.by_tenure(
        profile.clean_subscribers(_read_subscribers(spark, data_dir))
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded model inputs, with one row per subscriber and feature."""
    subscribers_df = select_model_rows(_read_subscribers(spark, data_dir))
    return feature_values(subscribers_df, fit_encoding(subscribers_df).features).select(
        "subscriber_id", "feature", "value"
    )


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment of each subscriber."""
    return with_split(select_model_rows(_read_subscribers(spark, data_dir))).select(
        "subscriber_id", "churn_flag", "split"
    )


def churn_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs, standardized using training-set statistics only."""
    split_df = with_split(select_model_rows(_read_subscribers(spark, data_dir)))
    features_df = fit_encoding(split_df, F.col("split") == "train").features
    return feature_values(split_df, features_df).select(
        "subscriber_id", "feature", "value", "split", "z"
    )


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the univariate ROC AUC of each feature."""
    return evaluation.feature_auc(select_model_rows(_read_subscribers(spark, data_dir)))


def churn_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return its standardized coefficients with the direction of their effect on churn."""
    return train(
        with_split(select_model_rows(_read_subscribers(spark, data_dir)))
    ).effects()


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability of each subscriber in the test set."""
    _, scores_df = evaluation.train_and_test(
        select_model_rows(_read_subscribers(spark, data_dir))
    )
    return scores_df


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 on the test set."""
    return evaluation.classification_report(churn_scores(spark, data_dir))


def churn_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative lift by churn risk decile on the test set."""
    return evaluation.lift_table(churn_scores(spark, data_dir))


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and observed churn rates by score band on the test set."""
    subscribers_df = select_model_rows(_read_subscribers(spark, data_dir))
    _, scores_df = evaluation.train_and_test(subscribers_df)
    return evaluation.calibration_table(
        scores_df, subscribers_df.agg(F.avg("churn_flag")).scalar()
    )


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full churn report and return its findings."""
    return jobs.write_churn_report(
        spark, data_dir, create_scratch_dir(spark, "churn-report")
    )


def churn_score_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the full subscriber base, then write and return its scores."""
    return jobs.score_base(spark, data_dir, create_scratch_dir(spark, "churn-scores"))


def churn_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual revenue at risk by segment across the full subscriber base."""
    subscribers_df = select_model_rows(_read_subscribers(spark, data_dir))
    return evaluation.revenue_at_risk(train(subscribers_df).score(subscribers_df))


def churn_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select active subscribers for a contract offer, an onboarding call or a payment incentive."""
    return jobs.plan_retention(
        spark, data_dir, create_scratch_dir(spark, "churn-retention")
    )


def churn_offer_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscriber's churn risk reduction and the revenue retained if they accept their retention offers."""
    output_dir = create_scratch_dir(spark, "churn-offers")
    jobs.train_and_save_model(spark, data_dir, output_dir)
    return jobs.estimate_offer_impact(spark, data_dir, output_dir)
