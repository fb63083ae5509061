"""Retention playbook: assign offers to active subscribers and estimate the revenue impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.churn.evaluation import BILLING_MONTHS
from tallyworks.plans.churn.model import HIGH_RISK_THRESHOLD, ChurnModel
from tallyworks.plans.churn.profile import has_valid_total_charges

ONBOARDING_MONTHS = 3

# Maps each offer to the (subscriber column, new value) applied when it is accepted.
OFFERS = {
    "contract_offer": ("contract", "Annual"),
    "autopay_offer": ("payment_method", "Direct debit"),
}


def action_conditions() -> dict[str, Column]:
    """Return each action's eligibility condition. Actions are independent; only the first needs a churn score."""
    return {
        "contract_offer": (F.col("contract") == "Rolling")
        & (F.col("churn_prob") >= HIGH_RISK_THRESHOLD),
        "onboarding_call": (F.col("internet_service") == "Fibre")
        & F.col("tenure").between(0, ONBOARDING_MONTHS),
        "autopay_offer": F.col("payment_method") == "e-Wallet",
    }


def _with_actions(subscribers: DataFrame, model: ChurnModel) -> DataFrame:
    active = model.with_probability(
        subscribers.filter(~F.col("churn").eqNullSafe("Yes"))
    )
    scored = active.withColumn(
        "churn_prob", F.when(has_valid_total_charges(), F.col("churn_prob"))
    )
    flags = {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in action_conditions().items()
    }
    revenue = (BILLING_MONTHS * F.col("monthly_charges")).cast("decimal(14,2)")
    return scored.withColumns({"annual_revenue": revenue, **flags})


def build_retention_playbook(subscribers: DataFrame, model: ChurnModel) -> DataFrame:
    """Return active subscribers with a flag per action. ``churn_prob`` is null for rows that cannot be scored."""
    return _with_actions(subscribers, model).select(
        "subscriber_id", "churn_prob", "annual_revenue", *action_conditions()
    )


def offer_impact(subscribers: DataFrame, model: ChurnModel) -> DataFrame:
    """Rescore each scored subscriber with an offer, assuming they accept all their offers and nothing else changes.

    ``revenue_protected`` is their full ``annual_revenue`` if this moves them below the high-risk threshold. The model
    captures correlation, not causation, so this sizes a campaign but does not predict its result.
    """
    eligible = (
        _with_actions(subscribers, model)
        .filter(F.col("churn_prob").isNotNull())
        .filter(" OR ".join(OFFERS))
    )
    updates = {
        name: F.when(F.col(offer), value).otherwise(F.col(name))
        for offer, (name, value) in OFFERS.items()
    }
    rescored = model.with_probability(
        eligible.withColumnRenamed("churn_prob", "before").withColumns(updates)
    )
    exits_high_risk = (F.col("before") >= HIGH_RISK_THRESHOLD) & (
        F.col("churn_prob") < HIGH_RISK_THRESHOLD
    )
    return rescored.select(
        "subscriber_id",
        *OFFERS,
        "annual_revenue",
        F.col("before").alias("churn_prob"),
        F.col("churn_prob").alias("churn_prob_after"),
        F.when(exits_high_risk, F.col("annual_revenue"))
        .otherwise(0)
        .cast("decimal(14,2)")
        .alias("revenue_protected"),
    )


def offer_totals(impact: DataFrame) -> DataFrame:
    """Aggregate to one row: subscribers with an offer, high-risk counts before and after, and revenue protected."""
    return impact.agg(
        F.count("*").alias("subscribers"),
        F.count_if(F.col("churn_prob") >= HIGH_RISK_THRESHOLD).alias(
            "high_risk_before"
        ),
        F.count_if(F.col("churn_prob_after") >= HIGH_RISK_THRESHOLD).alias(
            "high_risk_after"
        ),
        F.zeroifnull(F.sum("revenue_protected")).alias("revenue_protected"),
    )
