"""Housing completions: pooled ridge forecasts with backtests, conformal intervals and mortgage-rate scenarios.

A *series* is one ``(target, district)`` pair. ``y`` is the flow being forecast (completions), and ``uc`` is the stock
used as its leading indicator (units under construction). An *origin* is the last month of data available to a
forecast. The *cutoff* is the origin of the holdout year. ``run.ForecastRun`` orchestrates the steps.
"""
