"""Jobs that load, write, update and export the retail tables. Each job is safe to rerun after an interruption."""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyworks.functions.dates import US_DATE
from tallyworks.operators.ranking import sort_and_number_rows
from tallyworks.operators.rows import explode_variants, union_by_name
from tallyworks.plans.retail import pricing, tables
from tallyworks.plans.retail.store import RetailStore
from tallyworks.sources.csv_extracts import parse_csv_extracts
from tallyworks.sources.csv_records import numbered_records
from tallyworks.sources.csv_tables import describe_exports, export_tables, write_csv
from tallyworks.sources.date_layouts import (
    count_parse_outcomes,
    build_date_parsers,
    normalize_dates,
)
from tallyworks.sources.imports import report_unparsed_dates
from tallyworks.sources.schemas import get_table_schema
from tallyworks.sources.tables import (
    cached,
    read_table,
    count_table_rows,
    get_table_path,
    write_bucketed,
    write_table,
    write_tables,
)

# Key columns that uniquely identify a row in each standard report.
REPORT_KEYS = {
    "retail_yearly_growth": ["year"],
    "retail_top_subcategories": ["category", "sub_category"],
    "retail_loss_makers": ["sub_category"],
    "retail_cohort_retention": ["cohort_year"],
    "retail_rfm_segments": ["segment"],
    "retail_shipping_lag": ["ship_mode", "region"],
    "retail_top_customers": ["region", "customer_name"],
}


def ingest_order_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``(file_name, content)`` CSV extracts to the typed ``order_lines`` table and return it.

    Records with more fields than their header are written to ``quarantine``.
    """
    raw_schema = get_table_schema("order_lines")
    schema = StructType(
        [
            StructField(c.name, DateType()) if c.name in tables.DATE_COLUMNS else c
            for c in raw_schema
        ]
    )
    with cached(parse_csv_extracts(files_df, schema, US_DATE)) as records:
        has_extra_fields = F.col("overlong_record").isNotNull()
        outputs = {
            "order_lines": records.filter(~has_extra_fields).drop("overlong_record"),
            "quarantine": records.filter(has_extra_fields).select(
                "file_name", "overlong_record"
            ),
        }
        return write_tables(files_df.sparkSession, outputs, output_dir)["order_lines"]


def load_order_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load the raw CSV order extracts into one typed table and return it, quarantining records with extra fields."""
    return ingest_order_files(
        read_table(spark, data_dir, "order_files"), output_dir
    ).drop("record_no")


def build_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    order_buckets: int | None = None,
) -> DataFrame:
    """Write customers, products, orders, order items and rejected lines, and return the written row counts.

    If ``order_buckets`` is set, orders and items are bucketed by order id and also registered in the current database
    as ``retail_orders`` and ``retail_order_items``, so they can be joined without a shuffle.
    """
    normalized = tables.normalize(read_table(spark, data_dir, "order_lines"))
    bucketed = {}
    for name in ("orders", "order_items") if order_buckets else ():
        df = normalized.pop(name)
        path = f"{output_dir}/{name}"
        bucketed[name] = write_bucketed(
            df, f"retail_{name}", path, tables.ORDER.key, order_buckets
        )
    return count_table_rows(write_tables(spark, normalized, output_dir) | bucketed)


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Read the four tables written by ``build_tables`` or ``load_increment``."""
    store = RetailStore(spark, tables_dir)
    if store.version() is not None:
        return {name: store.read(name) for name in tables.TABLE_NAMES}
    return {
        name: spark.read.parquet(f"{tables_dir}/{name}") for name in tables.TABLE_NAMES
    }


def compare_discount_cap(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    cap: float = pricing.DISCOUNT_CAP,
) -> DataFrame:
    """Simulate a discount cap per sub-category on the stored tables, then write and return ``discount_cap``."""
    table_dfs = read_tables(spark, tables_dir)
    comparison = pricing.discount_cap(
        table_dfs["order_items"], table_dfs["products"], cap
    )
    return write_table(comparison, f"{output_dir}/discount_cap")


def upsert_lines(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert the order feed into the flat order table, seeded from the base lines if absent, and return the table."""
    store = RetailStore(spark, output_dir)
    store.seed(read_table(spark, data_dir, "order_lines"))
    store.merge(read_table(spark, data_dir, "order_feed"))
    return store.lines.read().drop("changed_at")


def load_increment(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Incrementally apply the order feed to the stored retail tables and return the changed orders."""
    store = RetailStore(spark, output_dir)
    store.seed(read_table(spark, data_dir, "order_lines"))
    if store.version() is None:
        store.catch_up()
    start_version = store.version()
    store.merge(read_table(spark, data_dir, "order_feed"))
    store.catch_up()
    return store.order_changes(start_version)


def export_products(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export the product table as CSV and return the data read back from the export."""
    lines = tables.valid_lines(read_table(spark, data_dir, "order_lines"))
    return write_csv(tables.PRODUCT.rows(lines), f"{output_dir}/products")


def standard_reports() -> dict[str, str]:
    """Return the bundled Spark SQL reports, keyed by name."""
    files = sorted(
        (resources.files(__package__) / "suite").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _run_reports(
    table_dfs: Mapping[str, DataFrame], reports: Mapping[str, str]
) -> dict[str, DataFrame]:
    spark = table_dfs["orders"].sparkSession
    results = {}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs)
    for name, query in reports.items():
        statement = (
            query.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        results[name] = spark.sql(f"WITH {ctes} (\n{statement}\n)", **table_dfs)
    return results


def run_report_suite(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    reports: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run named SQL reports on the stored retail tables, export each as CSV, and return a summary of the exports.

    Each report is a single SELECT over ``customers``, ``products``, ``orders`` and ``order_items``. These names are
    bound as CTEs scoped to the statement, so the session's views are not affected.
    """
    reports = standard_reports() if reports is None else reports
    export_tables(
        spark, _run_reports(read_tables(spark, tables_dir), reports), output_dir
    )
    return describe_exports(spark, output_dir, list(reports), "report")


def _unpivot_report(report_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a report with a ``row_no`` column into one row per cell. Empty strings become null, as in CSV."""

    def build_cell(name: str, dtype: str) -> dict:
        text, number = (
            (F.nullif(F.col(name), F.lit("")), None)
            if dtype == "string"
            else (None, F.col(name))
        )
        return {
            "column_name": name,
            "text_value": text,
            "number_value": F.lit(number).cast("double"),
        }

    cells = explode_variants(build_cell(*column) for column in df.drop("row_no").dtypes)
    return df.select(F.lit(report_name).alias("report"), "row_no", cells)


def report_from_extracts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Build the tables from the CSV extracts and the flat file, export the standard reports, and return them unpivoted.

    Deduplication prefers extracts over the flat file, ordered by file name and then record number. The output directory
    contains ``extracts``, ``tables``, and the reports as Parquet in ``results`` and as CSV in ``reports``.
    """
    typed_df = ingest_order_files(
        read_table(spark, data_dir, "order_files"), f"{output_dir}/extracts"
    )
    extracts_df = typed_df.withColumns(
        {name: F.date_format(name, US_DATE) for name in tables.DATE_COLUMNS}
    )
    combined_df = union_by_name(read_table(spark, data_dir, "order_lines"), extracts_df)
    tagged_df = combined_df.withColumn("from_flat_file", F.col("record_no").isNull())
    normalized = tables.normalize(
        tagged_df, order=["from_flat_file", "file_name", "record_no", "row_id"]
    )
    results = {}
    for name, df in _run_reports(
        write_tables(spark, normalized, f"{output_dir}/tables"), standard_reports()
    ).items():
        sorted_df = sort_and_number_rows(
            df.select(F.struct("*").alias("row")),
            [f"row.{key}" for key in REPORT_KEYS[name]],
        )
        results[name] = sorted_df.select(F.col("position").alias("row_no"), "row.*")
    results = write_tables(spark, results, f"{output_dir}/results")
    export_tables(
        spark,
        {name: df.drop("row_no") for name, df in results.items()},
        f"{output_dir}/reports",
    )
    return union_by_name(*(_unpivot_report(name, df) for name, df in results.items()))


def import_order_extracts(
    lines: DataFrame,
    extract_col: str,
    data_dir: str,
    added_layouts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize date formats across extracts, write the lines to the raw ``order_lines`` table, and return it.

    ``extract_col`` identifies each line's source extract. The output keeps this column, along with the detected date
    format in ``layout`` and the original text of any date that failed to parse.
    """
    normalized_df = normalize_dates(
        lines, extract_col, tables.DATE_COLUMNS, build_date_parsers(added_layouts)
    )
    return write_table(normalized_df, get_table_path(data_dir, "order_lines"))


def _as_order_lines(records: DataFrame, *extra_cols: str) -> DataFrame:
    schema = get_table_schema("order_lines")
    if missing_cols := [
        name for name in schema.names[1:] if name not in records.columns
    ]:
        raise ValueError(f"The order file has no column for {', '.join(missing_cols)}.")
    with_ids = (
        records
        if "row_id" in records.columns
        else records.withColumn("row_id", F.col("record_no"))
    )
    return with_ids.select(*extra_cols, *schema.names)


def import_order_csv(
    spark: SparkSession, source: str, data_dir: str, single_line: bool = False
) -> DataFrame:
    """Import a CSV order file of any size into the raw ``order_lines`` table, adding ``record_no``, and return it.

    Values, including dates, are preserved as written. Set ``single_line`` if no field contains a line break to read
    the file in parallel, with identical rows and record numbers. If ``row_id`` is missing, ``record_no`` is used.
    """
    with numbered_records(
        spark, source, get_table_schema("order_lines"), single_line=single_line
    ) as records:
        return write_table(
            _as_order_lines(records, "record_no"),
            get_table_path(data_dir, "order_lines"),
        )


def import_dated_extracts(
    spark: SparkSession,
    source: str,
    data_dir: str,
    added_layouts: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Import CSV order extracts with mixed date formats into ``order_lines`` and return date parsing outcome counts.

    Each extract is parsed with the format that matches the most order dates: either a standard format or one from
    ``added_layouts``, which may include a time of day. Unparsed date counts are written to ``lost_dates/order_lines``.
    """
    with numbered_records(
        spark, source, get_table_schema("order_lines"), single_line=single_line
    ) as records:
        imported_df = import_order_extracts(
            _as_order_lines(records, "extract"), "extract", data_dir, added_layouts
        )
    outcomes = count_parse_outcomes(imported_df, "extract", tables.DATE_COLUMNS)
    report_unparsed_dates(outcomes, "extract", data_dir, "order_lines")
    return outcomes
