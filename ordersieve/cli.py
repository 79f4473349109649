"""The command line: one subcommand per job, for a scheduler or a person to call.

Each command logs its progress to standard error and prints its outcome as JSON. It exits with 0
on success, with 1 if the run could not start for its choice of files, and with a traceback on
any other failure.
"""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ordersieve.catalog import find_query, query_names
from ordersieve.jobs.archive import archive_inputs
from ordersieve.jobs.capture import capture_folder
from ordersieve.jobs.cleaning import BadSelection, RunOptions, clean_pattern
from ordersieve.jobs.publish import curated_table, publish_folder
from ordersieve.jobs.requests import resolve_folder, process_path_request
from ordersieve.jobs.retry import retry_failures
from ordersieve.jobs.run import Run, now, read_run_log
from ordersieve.jobs.status import get_folder_status
from ordersieve.jobs.watcher import poll_folder
from ordersieve.session import build_session, check_cluster
from ordersieve.sources.folder import CsvFolder
from ordersieve.sources.watch_state import import_state_from_json
from ordersieve.streaming.arrivals import watch_folder
from ordersieve.workspace import disposable_checkpoints


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean all input files, or the chosen ones; duplicates are sought within each file."""
    folder = CsvFolder(spark, args.input)
    return process_path_request(
        folder, _run_from_args(args), args.files, args.glob, _options_from_args(args)
    )


def pool(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean the files that match a pattern as one source, finding duplicates across them."""
    folder = resolve_folder(args.pattern, CsvFolder(spark, args.input))
    return clean_pattern(
        folder, args.pattern, _run_from_args(args), _options_from_args(args)
    )


def poll(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Check the folder once, and clean what was added or changed since the last poll."""
    inherited = import_state_from_json(spark, *args.inherit) if args.inherit else None
    done = poll_folder(
        CsvFolder(spark, args.input),
        _run_from_args(args),
        inherited,
        _options_from_args(args),
    )
    return {"action": done.action, "summary": done.summary}


def stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean new files batch by batch, resuming where the last call ended."""
    watch_folder(
        CsvFolder(spark, args.input), args.output, args.every, _options_from_args(args)
    )
    return {"caught_up": True}


def retry(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean the files whose run failed or was killed and that no later run has handled."""
    run_log = read_run_log(spark, args.output)
    owed = retry_failures(
        CsvFolder(spark, args.input),
        run_log,
        _run_from_args(args),
        _options_from_args(args),
    )
    present = col("present")
    counts = count_if(present).alias("retried_files"), count_if(~present).alias(
        "gone_files"
    )
    return owed.agg(*counts).first().asDict()


def status(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Count the files that still need a run, and sum up the runs of the last days."""
    return get_folder_status(CsvFolder(spark, args.input), args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Replace the curated table, all or nothing, by the clean rows of all input files."""
    table = curated_table(spark, f"{args.output}/curated_orders")
    publish_folder(CsvFolder(spark, args.input), table, _run_from_args(args).started_at)
    published = table.snapshot()
    obsolete = table.obsolete_files()
    return {
        "version": published.version,
        "location": published.location,
        "obsolete": obsolete,
    }


def archive(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Keep a checked copy of the input files' text, from which a run can be replayed."""
    folder = CsvFolder(spark, args.input)
    files = archive_inputs(
        folder, f"{args.output}/archive", _run_from_args(args).run_id
    )
    counts = F.max("archive_folder").alias("folder"), count_if("archived").alias(
        "files"
    )
    return files.agg(*counts).first().asDict()


def capture(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the input folder into a new data folder, on which the ready-made queries can run."""
    capture_folder(CsvFolder(spark, args.input), args.output, args.lenient_headers)
    return {"data_dir": args.output}


def query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a ready-made query on a data folder, and write its result as Parquet."""
    function = find_query(args.name)
    writes = "output_dir" in inspect.signature(function).parameters
    result = function(
        spark, args.data, **({"output_dir": args.output} if writes else {})
    )
    path = f"{args.output}/results/{args.name}/{Run(args.output).run_id}"
    result.write.parquet(path)
    return {"result": path, "columns": result.columns}


def ping(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Check that the cluster answers."""
    return {"counted_rows": check_cluster(spark)}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``action`` to the function that serves it."""
    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument(
        "--input", required=True, help="the folder in which CSV files arrive"
    )
    folders.add_argument("--output", required=True, help="the folder to write under")

    timing = argparse.ArgumentParser(add_help=False)
    timing.add_argument(
        "--started-at",
        type=_instant,
        help="the run's start in ISO 8601, by default now; an earlier run's start repeats that run",
    )

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--lenient-headers",
        action="store_true",
        help="ignore case and padding in headers, and accept semicolons as separators",
    )

    writing = argparse.ArgumentParser(add_help=False, parents=[reading])
    writing.add_argument(
        "--across-files",
        action="store_true",
        help="also find duplicates between the files of one run",
    )
    writing.add_argument(
        "--format", default="csv", help="of the row datasets, by default csv"
    )
    writing.add_argument(
        "--part-files", type=int, help="the number of files per row dataset"
    )
    writing.add_argument(
        "--no-per-file-folders",
        dest="per_file_folders",
        action="store_false",
        help="do not give each input file folders for its own report and duplicates",
    )

    parser = argparse.ArgumentParser(
        prog="ordersieve", description="Clean order files with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        about = action.__doc__
        sub = commands.add_parser(
            action.__name__, parents=parents, help=about, description=about
        )
        sub.set_defaults(action=action)
        return sub

    running = command(run, folders, timing, writing)
    running.add_argument(
        "--files",
        default=os.environ.get("INPUT_FILES"),
        help="names or paths joined by colons; overrides --glob; by default $INPUT_FILES",
    )
    running.add_argument(
        "--glob",
        default=os.environ.get("INPUT_GLOB"),
        help="a pattern, perhaps after a folder; by default $INPUT_GLOB, or else *.csv",
    )
    command(pool, folders, timing, writing).add_argument(
        "pattern", help="such as 'web_*.csv'"
    )
    command(poll, folders, timing, writing).add_argument(
        "--inherit",
        nargs=2,
        metavar=("MANIFEST", "SEEN"),
        help="an earlier watcher's two JSON files, to start from while there is no state yet",
    )
    command(stream, folders, writing).add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    command(retry, folders, timing, writing)
    command(status, folders)
    command(publish, folders, timing)
    command(archive, folders, timing)
    command(capture, folders, reading)
    querying = command(query)
    querying.add_argument(
        "name", choices=query_names(), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    querying.add_argument("--output", required=True, help="the folder to write under")
    command(ping)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Serve one command line and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordersieve").setLevel(logging.INFO)
    spark = build_session(f"ordersieve {args.action.__name__}")
    try:
        with disposable_checkpoints(spark):
            outcome = args.action(spark, args)
    except BadSelection as problem:
        print(problem, file=sys.stderr)
        return 1
    print(json.dumps(outcome, indent=2))
    return 0


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _run_from_args(args: argparse.Namespace) -> Run:
    return Run(args.output, args.started_at or now())


def _options_from_args(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        file_format=args.format,
        part_files=args.part_files,
        per_file_folders=args.per_file_folders,
        lenient_headers=args.lenient_headers,
        across_files=args.across_files,
    )
