"""Subscriber churn analysis: churn rates, predictors and revenue at risk."""
