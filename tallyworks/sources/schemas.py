"""Raw table schemas. Manually entered fields are stored as strings so that invalid values can be counted."""

from pyspark.sql.types import StructType

_INCIDENT_FIELDS = "log_time string, day_name string, station string, code string, min_delay int, line string"

_ORDER_LINE_FIELDS = """
    row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,
    customer_id string, customer_name string, segment string,
    country string, city string, state string, postal_code string, region string,
    product_id string, category string, sub_category string, product_name string,
    sales decimal(18,4), quantity int, discount decimal(3,2), profit decimal(18,4)
"""

_SUBSCRIBER_FIELDS = """
    subscriber_id bigint, senior_citizen string, partner string, dependents string, tenure int,
    contract string, internet_service string, online_security string, tech_support string,
    paperless_billing string, payment_method string,
    monthly_charges decimal(10,2), total_charges string, churn string
"""

_HOUSING_RETURN_FIELDS = """
    report_month string, district string, dwelling_type string, surveyed string,
    completions string, under_construction string, housing_starts string,
    mortgage_rate string, policy_rate string, permit_value string
"""

SCHEMAS = {
    "delay_log": f"log_id bigint, log_date string, {_INCIDENT_FIELDS}",
    "delay_archive": f"log_date date, {_INCIDENT_FIELDS}",
    "delay_codes": "code string, code_id bigint, description string",
    "delay_workbooks": "file_name string, content binary",
    "order_lines": _ORDER_LINE_FIELDS,
    "order_feed": f"feed_id bigint, changed_at timestamp_ntz, {_ORDER_LINE_FIELDS}",
    "order_files": "file_name string, content string",
    "subscribers": _SUBSCRIBER_FIELDS,
    "housing_months": f"row_id bigint, {_HOUSING_RETURN_FIELDS}",
    "housing_updates": f"update_id bigint, release_no int, {_HOUSING_RETURN_FIELDS}",
    "housing_workbooks": "file_name string, content binary",
}


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[table])
