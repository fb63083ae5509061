"""Inspect, clean, tokenize and shard a corpus from the command line."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.catalog import collect_queries
from tallyworks.llm import queries
from tallyworks.llm.jobs import CLEANING_STEPS, clean_corpus
from tallyworks.llm.sharding import ShardSet, reshard, write_shards
from tallyworks.llm.token_files import TokenFormat, read_token_files, write_token_files
from tallyworks.session import get_or_create_session
from tallyworks.sources.tables import write_table


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one operator and write its per-document results."""
    return write_table(
        collect_queries(queries)[args.name](spark, args.source),
        f"{args.output_dir}/{args.name}",
    )


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply cleaning steps that filter or rewrite documents."""
    return clean_corpus(spark, args.source, args.output_dir, args.steps)


def _run_tokenize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write documents as compressed token ids and verify the output."""
    write_token_files(
        spark.read.parquet(args.source),
        args.output_dir,
        args.tokenizer,
        TokenFormat(args.end_id),
    )
    written_df = read_token_files(spark, args.output_dir, with_ids=False)
    return written_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


def _run_shard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write documents to shards."""
    return write_shards(
        spark.read.parquet(args.source), args.output_dir, args.shards
    ).sizes()


def _run_reshard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Change the number of shards, moving as few bytes as possible."""
    return reshard(ShardSet(spark, args.source), args.output_dir, args.shards).sizes()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output_dir")
        subparser.set_defaults(run=handler)
        return subparser

    tables_help = "the folder of input tables"
    documents_help = "a Parquet table of documents"
    add_command("report", _run_report, tables_help).add_argument(
        "name", choices=collect_queries(queries)
    )
    add_command("clean", _run_clean, tables_help).add_argument(
        "steps", nargs="+", choices=CLEANING_STEPS
    )
    tokenize_parser = add_command("tokenize", _run_tokenize, documents_help)
    tokenize_parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    tokenize_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_command("shard", _run_shard, documents_help).add_argument("shards", type=int)
    add_command("reshard", _run_reshard, "the output of shard or reshard").add_argument(
        "shards", type=int
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(get_or_create_session(), args).show(truncate=60)
    except (AnalysisException, FileExistsError) as error:
        raise SystemExit(f"tallyworks.llm: {error}") from None
