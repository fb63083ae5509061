"""Jobs that load and merge housing returns and publish the forecast. Each is safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH
from tallyworks.operators.ranking import with_position
from tallyworks.operators.rows import explode_variants, union_by_name
from tallyworks.plans.forecast import (
    accuracy,
    outlook,
    projection,
    reconciliation,
    store,
    tracking,
)
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.panel import SERIES_KEY, as_panel, has_valid_month
from tallyworks.plans.forecast.run import ForecastRun, PublishingRun
from tallyworks.sources.csv_tables import (
    describe_exports,
    export_tables,
    format_float_columns,
)
from tallyworks.sources.tables import (
    materialize_if_missing,
    read_table,
    staged,
    write_table,
)
from tallyworks.sources.workbooks import (
    SheetColumn,
    SheetLayout,
    ingest_workbooks,
    month_cell,
    number_cell,
)

RETURNS_SHEET = SheetLayout(
    sheet="Housing + Econ",
    header_row=2,
    columns=(
        SheetColumn("Period", "period", month_cell),
        SheetColumn("Regional District", "district"),
        SheetColumn("Std. Dwelling Type", "dwelling_type"),
        SheetColumn("Surveyed", "surveyed"),
        SheetColumn("Completions", "completions", number_cell),
        SheetColumn("Under Constr.", "under_construction", number_cell),
        SheetColumn("Starts", "housing_starts", number_cell),
        SheetColumn("Mortgage Rate", "mortgage_rate", number_cell),
    ),
)


def load_housing_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Ingest workbooks into the typed ``housing_returns`` table, record unreadable files, and return the table."""
    files = read_table(spark, data_dir, "housing_workbooks")
    return ingest_workbooks(files, RETURNS_SHEET, output_dir, "housing_returns")


def upsert_returns(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert the releases into the stored ``returns`` table and return it."""
    base, updates = (
        read_table(spark, data_dir, name)
        for name in ("housing_months", "housing_updates")
    )
    return store.merge_releases(spark, f"{output_dir}/returns", base, updates)


def _load_or_compute_metrics(run: ForecastRun, output_dir: str) -> DataFrame:
    metrics_path = f"{output_dir}/holdout_metrics"
    return materialize_if_missing(
        run.spark, metrics_path, lambda: accuracy.holdout_metrics(run.holdout)
    )


def store_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Return the stored holdout metrics, computing and writing them only if they are missing."""
    return _load_or_compute_metrics(
        ForecastRun(read_table(spark, data_dir, "housing_months"), config), output_dir
    )


def _publish(
    run: PublishingRun, metrics: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    write_table(
        run.returns.filter(~has_valid_month()), f"{output_dir}/unreadable_months"
    )
    summary = format_float_columns(run.summary(metrics))
    summary_items = explode_variants(
        {"item": name, "value": F.col(name).cast("string")} for name in summary.columns
    )
    feeds = {
        "forecast_unified": outlook.build_unified_feed(run.series, run.bounded),
        "scenario_forecast": run.scenarios,
        "backtest_receipts": run.receipts,
        "backtest_summary": accuracy.summarize_holdout(run.receipts),
        "construction_backlog": outlook.round_backlog(
            outlook.backlog(run.series, run.baseline)
        ),
        "rate_sensitivity": run.sensitivity,
        "forecast_diagnostics": accuracy.diagnostics(
            metrics, run.series, run.top_features
        ),
        "forecast_run_summary": summary.select(summary_items),
    }
    return export_tables(run.spark, feeds, output_dir)


def _recompute_and_publish(
    returns: DataFrame, output_dir: str, config: ForecastConfig | None
) -> DataFrame:
    """Overwrite the holdout metrics and all feeds, and return the unified feed read back from storage."""
    run = PublishingRun(returns, config)
    metrics = write_table(
        accuracy.holdout_metrics(run.holdout), f"{output_dir}/holdout_metrics"
    )
    return _publish(run, metrics, output_dir)["forecast_unified"]


def publish_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Tune, backtest, calibrate and forecast all series, then export and summarize the eight dashboard CSV feeds.

    Holdout metrics from an earlier run are reused; use ``refresh_feeds`` if the housing returns have changed.
    Rows with an unparseable month are written to ``unreadable_months``.
    """
    run = PublishingRun(read_table(spark, data_dir, "housing_months"), config)
    feeds = _publish(run, _load_or_compute_metrics(run, output_dir), output_dir)
    return describe_exports(spark, output_dir, list(feeds), "feed")


def refresh_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Upsert new releases, retrain, overwrite the holdout metrics and all feeds, and return the published forecast."""
    returns = store.with_ordered_row_id(upsert_returns(spark, data_dir, output_dir))
    published = _recompute_and_publish(returns, output_dir, config).filter(
        F.col("data_type") == "Forecast"
    )
    return published.select(
        *accuracy.FEED_COLUMN_NAMES.values(),
        "completions_value",
        "pi_lower_80",
        "pi_upper_80",
    )


def _as_raw_returns(sheet_rows: DataFrame) -> DataFrame:
    """Convert typed workbook rows to the ``housing_months`` format, with row IDs that sort before that table's."""
    ordered = with_position(sheet_rows, ["file_name", "sheet_row"])
    numeric_cols = [name for name, dtype in sheet_rows.dtypes if dtype == "double"]
    return ordered.withColumns(
        {
            "row_id": F.col("position") - F.expr(f"{2**64}BD"),
            "report_month": F.date_format("period", ISO_MONTH),
            **{name: F.col(name).cast("string") for name in numeric_cols},
        }
    ).drop("period", "position", "group_size")


def forecast_from_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Load the workbooks, union them with the monthly returns, publish all feeds, and return the unified feed.

    Rows from both sources with the same district, month and dwelling type are summed. Workbook rates take precedence.
    """
    workbooks = _as_raw_returns(load_housing_workbooks(spark, data_dir, output_dir))
    return _recompute_and_publish(
        union_by_name(read_table(spark, data_dir, "housing_months"), workbooks),
        output_dir,
        config,
    )


def track_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Compare the published forecast with actuals from later releases, then write and return ``forecast_tracking``.

    ``published_forecast`` and its ``benchmark`` are computed from ``housing_months`` alone, and only if missing.
    """
    run = ForecastRun(read_table(spark, data_dir, "housing_months"), config)

    def build_forecast() -> DataFrame:
        return outlook.build_unified_feed(run.series, run.bounded).filter(
            F.col("data_type") == "Forecast"
        )

    def build_benchmark() -> DataFrame:
        return projection.seasonal_naive(
            run.series, {run.calendar.end: run.config.horizon}
        )

    published = materialize_if_missing(
        spark, f"{output_dir}/published_forecast", build_forecast
    )
    naive = materialize_if_missing(spark, f"{output_dir}/benchmark", build_benchmark)
    actuals = as_panel(
        ForecastRun(upsert_returns(spark, data_dir, output_dir), config).smoothed, ["y"]
    )
    return write_table(
        tracking.compare_to_actuals(published, naive, actuals),
        f"{output_dir}/forecast_tracking",
    )


def reconcile_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: ForecastConfig | None = None,
) -> DataFrame:
    """Write and return ``forecast_reconciled``: the baseline forecast and its hierarchically reconciled version.

    Existing feeds in the output directory are left unchanged.
    """
    baseline = ForecastRun(
        read_table(spark, data_dir, "housing_months"), config
    ).baseline
    with staged(
        projection.explode_paths(baseline).select(
            *SERIES_KEY, "h", "period", "forecast"
        )
    ) as forecasts:
        reconciled = reconciliation.reconcile(forecasts).withColumnRenamed(
            "forecast", "base_forecast"
        )
        return write_table(reconciled, f"{output_dir}/forecast_reconciled")
