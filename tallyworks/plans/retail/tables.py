"""Normalization of the flat order file into customers, products, orders and order items."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import US_DATE, as_date, is_date
from tallyworks.operators.rows import explode_variants, first_row_per_key

FILE_ORDER = ("row_id",)
DATE_COLUMNS = ("order_date", "ship_date")
ITEM_COLUMNS = ("order_id", "product_id", "sales", "quantity", "discount", "profit")


@dataclass(frozen=True)
class EntitySpec:
    """An entity denormalized onto every order line. On conflict, the first line in the file takes precedence."""

    name: str
    table: str
    key: str
    attributes: tuple[str, ...]

    def rows(
        self, lines: DataFrame, *extra_cols: str, order: Sequence[str] = FILE_ORDER
    ) -> DataFrame:
        """Deduplicate valid lines by key, treating null as one key. ``extra_cols`` also come from the first line."""
        return first_row_per_key(lines, [self.key], order).select(
            *extra_cols, self.key, *self.attributes
        )

    def roll_up(self, lines: DataFrame, *measures: Column) -> DataFrame:
        """Like ``rows``, but also aggregate ``measures`` per key. This avoids joining the lines to the entity table."""
        first_values = (
            F.min_by(name, "row_id").alias(name) for name in self.attributes
        )
        return lines.groupBy(self.key).agg(*first_values, *measures)


CUSTOMER = EntitySpec(
    "customer", "customers", "customer_id", ("customer_name", "segment")
)
PRODUCT = EntitySpec(
    "product", "products", "product_id", ("product_name", "category", "sub_category")
)
ORDER = EntitySpec(
    "order",
    "orders",
    "order_id",
    (
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "city",
        "state",
        "region",
        "postal_code",
    ),
)
ENTITIES = (CUSTOMER, PRODUCT, ORDER)
TABLE_NAMES = (*(entity.table for entity in ENTITIES), "order_items")


def _has_valid_dates() -> Column:
    return is_date(F.col("order_date"), US_DATE) & is_date(F.col("ship_date"), US_DATE)


def valid_lines(flat: DataFrame) -> DataFrame:
    """Return the lines with a valid order date and ship date, with both columns parsed as dates."""
    return flat.filter(_has_valid_dates()).withColumns(
        {name: as_date(F.col(name), US_DATE) for name in DATE_COLUMNS}
    )


def rejected_lines(flat: DataFrame) -> DataFrame:
    """Return the lines that fail date validation, unchanged."""
    return flat.filter(~_has_valid_dates())


def normalize(
    flat: DataFrame, *extra_cols: str, order: Sequence[str] = FILE_ORDER
) -> dict[str, DataFrame]:
    """Return the four tables, each including ``extra_cols``, plus ``rejects``. ``order`` sets the dedup priority."""
    lines = valid_lines(flat)
    return {
        **{
            entity.table: entity.rows(lines, *extra_cols, order=order)
            for entity in ENTITIES
        },
        "order_items": lines.select(*extra_cols, *ITEM_COLUMNS),
        "rejects": rejected_lines(flat),
    }


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return the keys with conflicting attributes, with the number of lines that differ from the key's first line."""
    entity_records = explode_variants(
        {
            "entity": entity.name,
            "entity_id": F.col(entity.key),
            "version": F.array(
                *(F.col(name).cast("string") for name in entity.attributes)
            ),
        }
        for entity in ENTITIES
    )
    version_counts = (
        lines.select("row_id", entity_records)
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity", "entity_id", "version")
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_row"))
    )
    key_stats = version_counts.groupBy("entity", "entity_id").agg(
        F.count("*").alias("versions"),
        F.sum("lines").alias("line_count"),
        (F.sum("lines") - F.min_by("lines", "first_row")).alias("overruled_lines"),
    )
    return key_stats.filter(F.col("versions") > 1)
