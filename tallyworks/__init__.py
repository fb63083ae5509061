"""Business analytics on Spark: transit delays, retail sales, subscriber churn and housing forecasts."""

__version__ = "0.1.0"
