"""Run queries, jobs and streams from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.catalog import JOBS, STREAMS, get_all_queries
from tallyworks.session import get_or_create_session
from tallyworks.sources import imports
from tallyworks.sources.csv_tables import write_csv
from tallyworks.sources.schemas import SCHEMAS, get_table_schema
from tallyworks.sources.tables import write_table
from tallyworks.streaming.runner import TriggerConfig


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected two parts joined by =, not {text!r}"
        )
    return key, value


def _add_csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so read large files in parallel",
    )
    parser.add_argument(
        "--date-layouts",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="NAME=PATTERN",
        help="e.g. german=dd.MM.yyyy",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all queries, jobs and streams")

    def add_command(
        name: str, choices: Sequence[str], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("name", choices=choices, metavar="NAME")
        subparser.add_argument("data_dir", help="the folder of input tables")
        return subparser

    query_parser = add_command(
        "query", list(get_all_queries()), "run one query and show its first rows"
    )
    query_parser.add_argument(
        "--output", metavar="DIR", help="also store the whole result as DIR/NAME"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="store CSV instead of Parquet"
    )

    job_parser = add_command("job", list(JOBS), "run a job that stores its tables")
    job_parser.add_argument("output_dir")
    job_parser.add_argument(
        "--cap",
        type=float,
        help="for discount-cap: the highest discount, as a fraction",
    )
    _add_csv_options(job_parser)

    stream_parser = add_command("stream", list(STREAMS), "start or resume a stream")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files, e.g. every '5 minutes'",
    )

    import_parser = add_command(
        "import", list(SCHEMAS), "store CSV or XLSX files as the new input table NAME"
    )
    import_parser.add_argument(
        "source",
        help="a file, folder or pattern; one that ends in .xlsx is read as workbooks",
    )
    import_parser.add_argument(
        "--columns",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="HEADER=COLUMN",
    )
    import_parser.add_argument(
        "--sheet", help="the sheet to read, by default the first"
    )
    import_parser.add_argument(
        "--header-row",
        type=int,
        default=1,
        help="the row of the sheet that holds the headers",
    )
    _add_csv_options(import_parser)
    return parser


def _print_catalog() -> None:
    for title, functions in (
        ("Queries", get_all_queries()),
        ("Jobs", JOBS),
        ("Streams", STREAMS),
    ):
        print(f"{title}:")
        for name, function in functions.items():
            summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
            print(f"  {name:<32} {summary}")


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    import_args = args.source, args.data_dir, args.name
    if "content" in get_table_schema(args.name).names:
        return imports.import_raw_files(spark, *import_args)
    if args.source.endswith(".xlsx"):
        return imports.import_workbooks(
            spark, *import_args, dict(args.columns), args.sheet, args.header_row
        )
    return imports.import_csv(
        spark,
        *import_args,
        dict(args.columns),
        args.single_line,
        dict(args.date_layouts),
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layouts = dict(args.date_layouts)
    options = {
        "cap": args.cap,
        "single_line": args.single_line or None,
        "added_layouts": layouts or None,
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(JOBS[args.name]).parameters
    ):
        raise ValueError(
            f"The job {args.name} takes no {' and no '.join(unsupported)}."
        )
    return JOBS[args.name](spark, args.data_dir, args.output_dir, **job_kwargs)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "job":
        return _run_job(spark, args)
    if args.command == "stream":
        return STREAMS[args.name](
            spark, args.data_dir, args.output_dir, TriggerConfig(args.every)
        ).final()
    if args.command == "import":
        return _run_import(spark, args)
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    writer = write_csv if args.csv else write_table
    return writer(result_df, f"{args.output}/{args.name}") if args.output else result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    try:
        _run(get_or_create_session(), args).show(truncate=60)
    except (AnalysisException, FileExistsError, ValueError) as error:
        raise SystemExit(f"tallyworks: {error}") from None
