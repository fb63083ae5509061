"""Generic DataFrame operators: first-row selection, exact ranks, quantiles, time series, splits, ridge and metrics."""
