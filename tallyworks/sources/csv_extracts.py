"""Parse CSV extracts whose headers vary between files.

Spark's CSV source matches columns by position across all files. This module splits each file into records and
fields with JVM-side expressions, then maps the fields to the target schema using that file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyworks.functions.dates import parse_date
from tallyworks.functions.text import snake_case
from tallyworks.sources.raw_files import repartition_for_parsing

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"\G(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf"\G((?:{_QUOTED})?+[^,]*+),"


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _cast_field(text: Column, field: StructField, date_format: str) -> Column:
    value = (
        parse_date(text, date_format)
        if field.dataType == DateType()
        else text.try_cast(field.dataType)
    )
    return value.alias(field.name)


def _extract_data_records(files_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Return one row per data ``record``, with its header's ``width`` and the ``positions`` of ``column_names``."""
    text = F.col("content").cast("string")
    records = F.col("records")
    header = F.transform(
        _split_fields(F.get(records, 0)), lambda name: snake_case(_unquote_field(name))
    )
    positions = F.transform(
        F.lit(column_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    data_records = F.slice(records, 2, F.size(records))
    return (
        files_df.select(
            "file_name", F.regexp_extract_all(text, F.lit(_RECORD), 1).alias("records")
        )
        .withColumn("header", header)
        .select(
            "file_name",
            "records",
            F.size("header").alias("width"),
            positions.alias("positions"),
        )
        .select(
            "file_name",
            "width",
            "positions",
            F.posexplode(data_records).alias("record_no", "record"),
        )
    )


def parse_csv_extracts(
    files_df: DataFrame, schema: StructType, date_format: str
) -> DataFrame:
    """Parse ``(file_name, content)`` rows into records with the schema's columns and a zero-based ``record_no``.

    Headers are matched in snake case, and unknown headers are ignored. Missing columns, missing trailing fields,
    empty fields and values that fail to cast become null. A record with more fields than its header is unreliable;
    its raw text is returned in ``overlong_record``, which is null for all other records.
    """
    fields_df = repartition_for_parsing(
        _extract_data_records(files_df, schema.names)
    ).withColumn("fields", _split_fields(F.col("record")))
    aligned_df = fields_df.select(
        "file_name",
        "record_no",
        F.transform(
            "positions", lambda position: _unquote_field(F.get("fields", position))
        ).alias("texts"),
        F.when(F.size("fields") > F.col("width"), F.col("record")).alias(
            "overlong_record"
        ),
    )
    typed_cols = (
        _cast_field(F.col("texts")[index], field, date_format)
        for index, field in enumerate(schema)
    )
    return aligned_df.select("file_name", "record_no", *typed_cols, "overlong_record")
