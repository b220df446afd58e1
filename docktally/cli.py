"""Command-line interface to list and run queries, trace labels, and publish or query a completed review."""

from __future__ import annotations

import argparse
import inspect
import posixpath
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docktally import queries
from docktally.books import Books
from docktally.jobs.outputs import Outputs
from docktally.jobs.publication import control_totals, publish_review
from docktally.jobs.sql_pack import query_review, store_views
from docktally.jobs.trace import trace_labels
from docktally.session import get_session
from docktally.sources.publishing import Output, Publisher, get_file_format
from docktally.sources.readers import InputError
from docktally.sources.tables import Table
from docktally.streaming.runner import TriggerConfig


def _split_path(path: str) -> tuple[str, str]:
    folder, name = posixpath.split(path.rstrip("/"))
    try:
        get_file_format(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return folder or ".", name


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="docktally", description="Audit and optimize parcel spend."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the queries")
    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query or job"
    )
    run.add_argument("query", choices=queries.get_queries_by_name(), metavar="QUERY")
    run.add_argument("--input", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", help="folder for the tables and reports that a job keeps"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="store the returned rows as a table there"
    )
    run.add_argument(
        "--publish",
        type=_split_path,
        metavar="PATH",
        help="put the rows at this .parquet or .csv path",
    )
    run.add_argument(
        "--prefix", default="", help="analysis_pack: only analyses that start with this"
    )
    run.add_argument(
        "--interval", help='streams: keep running, with a batch every "1 minute", say'
    )
    run.add_argument(
        "--files-per-batch", type=int, help="streams: most files in one batch"
    )
    sql = subparsers.add_parser(
        "sql", parents=[common_parser], help="query shipments, invoices and audited"
    )
    sql.add_argument(
        "statement", help="SQL, or the start of a standing analysis's name"
    )
    source_group = sql.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--review", metavar="FOLDER", help="output folder of a finished spend_review"
    )
    source_group.add_argument(
        "--input", help="folder with the input tables, to rate and audit first"
    )
    publish = subparsers.add_parser(
        "publish", parents=[common_parser], help="put a review at its fixed paths again"
    )
    publish.add_argument(
        "review", metavar="FOLDER", help="output folder of a finished spend_review"
    )
    publish.add_argument(
        "--database",
        help="also name the outputs as tables in this database of the catalog",
    )
    trace = subparsers.add_parser(
        "trace",
        parents=[common_parser],
        help="show the shipments and bills of some labels",
    )
    trace.add_argument(
        "labels", nargs="+", metavar="LABEL", help="a tracking id, exactly as on file"
    )
    trace.add_argument("--input", required=True, help="folder with the input tables")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = queries.get_queries_by_name()[args.query]
    optional_kwargs = {
        "output_dir": args.output,
        "prefix": args.prefix,
        "pace": TriggerConfig(args.interval, args.files_per_batch),
    }
    query_params = inspect.signature(query).parameters
    if args.output and "output_dir" not in query_params:
        raise SystemExit(
            f"docktally: {args.query} keeps no tables; use --save to store its rows"
        )
    result = query(
        spark,
        args.input,
        **{k: v for k, v in optional_kwargs.items() if k in query_params},
    )
    if args.save:
        result = Table(spark, args.save).replace(result)
    if args.publish:
        folder, name = args.publish
        publisher = Publisher(spark, folder)
        publisher.publish(Output(name, result))
        result = publisher.read(name)
    return result


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in queries.get_queries_by_name().items()
        }
        sys.stdout.write(
            "".join(f"{name:27}{summary}\n" for name, summary in summaries.items())
        )
        return 0
    spark = get_session(args.local)
    try:
        if args.command == "run":
            result = _run_command(spark, args)
        elif args.command == "publish":
            publish_review(spark, args.review, args.database)
            result = control_totals(spark, args.review)
        elif args.command == "trace":
            result = trace_labels(Books(spark, args.input), args.labels)
        elif args.review:
            result = query_review(spark, args.review, args.statement)
        else:
            result = store_views(Books(spark, args.input), Outputs(spark)).answer(
                args.statement
            )
    except InputError as error:
        print(f"docktally: {error}", file=sys.stderr)
        return 2
    result.show(args.show, truncate=40)
    return 0
