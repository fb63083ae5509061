"""Read CSV records and number them in file order, regardless of how the files are split across tasks.

Each task numbers the records in its own input splits. A running total of per-split counts then provides each
split's global offset, so the records themselves are neither sorted nor shuffled.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import with_running_total
from tallyworks.operators.rows import normalize_columns
from tallyworks.sources.csv_tables import read_csv
from tallyworks.sources.tables import staged

_MALFORMED = "_malformed"
_SPLIT_COLUMNS = ["_file", "_split_start"]

# Match a line that ends inside a quoted field or is only its tail. Quotes in unquoted fields, as in 12", are literal.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_PARTIAL_RECORD = f'^(?:(?:{_FIELD},)*+"{_QUOTED_TEXT}|{_QUOTED_TEXT}")$'


def _is_record(single_line: bool) -> Column:
    """Return a predicate that excludes whitespace-only lines, which only one of Spark's two CSV readers skips.

    With ``single_line``, the predicate raises an error on an incomplete quoted field.
    """
    corrupt_record = F.col(_MALFORMED)
    has_text = corrupt_record.isNull() | corrupt_record.rlike(r"[^\x00-\x20]")
    if not single_line:
        return has_text
    error_message = F.format_string(
        "A quoted field of %s seems to hold a line break, against the declaration.",
        "_file",
    )
    return F.when(
        corrupt_record.rlike(_PARTIAL_RECORD), F.raise_error(error_message)
    ).otherwise(has_text)


@contextmanager
def numbered_records(
    spark: SparkSession,
    source: str,
    types: StructType | None = None,
    columns: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of numbered CSV records that is valid only inside the ``with`` block.

    All files must share the same header, or the read fails. ``columns`` maps headers to column names; other headers
    are converted to snake case. Columns in ``types`` are parsed as that type, with invalid values set to null; the
    rest are strings. Two columns are added: ``record_no`` is a one-based row number ordered by file name and position
    in the file, and ``extract`` is the file path, or the parent directory for Spark part files.

    Set ``single_line`` if no field contains a line break, so that a file can be read in parallel. It does not affect
    the rows or their numbering. The read fails if a multiline field is detected.
    """
    header_df = read_csv(spark, source, single_line=single_line)
    column_names = normalize_columns(
        header_df.withColumnsRenamed(dict(columns or {}))
    ).columns
    declared_types = {field.name: field.dataType for field in types or ()}
    fields = [
        StructField(header, declared_types.get(name, StringType()))
        for header, name in zip(header_df.columns, column_names)
    ]
    schema = StructType(fields).add(_MALFORMED, StringType())
    raw_df = read_csv(
        spark,
        source,
        schema,
        single_line,
        enforceSchema=False,
        columnNameOfCorruptRecord=_MALFORMED,
    )

    with_splits_df = raw_df.select(
        "*", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF(*column_names, _MALFORMED, *_SPLIT_COLUMNS)
    # Materialize the generated IDs so the offsets stay consistent with the records, even if a task is retried.
    with staged(
        with_splits_df.filter(_is_record(single_line)).withColumn(
            "_slot", F.monotonically_increasing_id()
        )
    ) as records_df:
        split_stats_df = records_df.groupBy(_SPLIT_COLUMNS).agg(
            F.count("*").alias("records"), F.max("_slot").alias("last_slot")
        )
        running_totals_df = with_running_total(
            split_stats_df, "records", _SPLIT_COLUMNS
        )
        offsets_df = broadcast_if_small(
            running_totals_df.select(
                *_SPLIT_COLUMNS, F.expr("running_total - last_slot AS _offset")
            )
        )
        record_no = F.expr("_slot + _offset")
        extract_path = F.regexp_replace("_file", r"/part-\d+-[^/]*$", "")
        numbered_df = records_df.join(offsets_df, _SPLIT_COLUMNS).withColumns(
            {"record_no": record_no, "extract": extract_path}
        )
        yield numbered_df.drop(*_SPLIT_COLUMNS, _MALFORMED, "_slot", "_offset")
