"""Command-line interface to refresh, publish and maintain a warehouse, or list and run individual jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from touchline.config import load_config
from touchline.jobs import all_jobs
from touchline.plans.publishing import describe_publication, publish_warehouse
from touchline.plans.refresh import STAGES, RefreshConfig, Run, describe_layers, refresh
from touchline.session import create_session
from touchline.sources.run_log import daily_counts, read_run_log
from touchline.sources.tables import TARGET_FILE_BYTES, Layer, Table
from touchline.sources.warehouse import Warehouse

JOB_OPTIONS = ("work_dir", "as_of", "delivery", "loaded_at")


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse.under(create_session(), arguments.warehouse)


def _refresh(arguments: argparse.Namespace) -> None:
    config = load_config(arguments.config) if arguments.config else RefreshConfig()
    run = Run(arguments.snapshot, _open_warehouse(arguments), arguments.as_of, config)
    refresh(
        replace(run, run_id=arguments.run_id or run.run_id),
        arguments.stage or tuple(STAGES),
    )
    if not arguments.stage:
        describe_layers(run.warehouse).show(truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    publish_warehouse(warehouse, arguments.target)
    describe_publication(warehouse.spark, arguments.target).show(truncate=False)


def _show_log(arguments: argparse.Namespace) -> None:
    counts = daily_counts(read_run_log(_open_warehouse(arguments)), STAGES)
    counts.orderBy(F.desc("run_date"), "table_name", "metric").show(
        arguments.rows, truncate=False
    )


def _compact(arguments: argparse.Namespace) -> None:
    table = Table(create_session(), arguments.table)
    table.compact(arguments.file_mib << 20)
    print(f"{len(table.file_sizes())} files make up {table.path}")


def _list_obsolete_files(arguments: argparse.Namespace) -> None:
    for layer in (Layer(create_session(), layer_dir) for layer_dir in arguments.layer):
        for name in layer.names():
            for path in layer.table(name).versions.obsolete_files():
                print(path)


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job_fn in all_jobs().items():
        print(f"{name:<27}{inspect.getdoc(job_fn).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job_fn = all_jobs()[arguments.job]
    parameters = inspect.signature(job_fn).parameters
    options = {
        name: value for name in JOB_OPTIONS if (value := getattr(arguments, name))
    }
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise SystemExit(
            f"{arguments.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    if "loaded_at" in parameters:
        options.setdefault("loaded_at", datetime.now(UTC))
    result = job_fn(create_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="A football data warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    refresh_cmd = commands.add_parser(
        "refresh", help="load a CSV snapshot into every layer of a warehouse"
    )
    refresh_cmd.set_defaults(command=_refresh)
    refresh_cmd.add_argument(
        "--snapshot", required=True, help="folder with one <table>.csv per source table"
    )
    refresh_cmd.add_argument(
        "--warehouse",
        required=True,
        help="folder for the layers, reports and run records",
    )
    refresh_cmd.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="also merge the histories, as of this day",
    )
    refresh_cmd.add_argument(
        "--run-id", help="resume the run with this id, or start one under it"
    )
    refresh_cmd.add_argument(
        "--stage",
        action="append",
        choices=list(STAGES),
        help="run only this stage; may repeat",
    )
    refresh_cmd.add_argument(
        "--config", help="TOML file with tables, rules, labels and history policies"
    )

    publish_cmd = commands.add_parser(
        "publish", help="copy Silver and Gold to fixed paths, as plain Parquet"
    )
    publish_cmd.set_defaults(command=_publish)
    publish_cmd.add_argument(
        "--warehouse", required=True, help="the warehouse to publish"
    )
    publish_cmd.add_argument(
        "--target", required=True, help="folder for <layer>/<table>.parquet"
    )

    log_cmd = commands.add_parser(
        "log", help="show the counts of each day's refresh, the latest first"
    )
    log_cmd.set_defaults(command=_show_log)
    log_cmd.add_argument(
        "--warehouse", required=True, help="the warehouse whose runs to show"
    )
    log_cmd.add_argument(
        "--rows", type=int, default=100, help="how many counts to show"
    )

    compact_cmd = commands.add_parser(
        "compact", help="join the small files of a table that grows by appending"
    )
    compact_cmd.set_defaults(command=_compact)
    compact_cmd.add_argument("table", help="the table's folder")
    compact_cmd.add_argument(
        "--file-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of file to aim for",
    )

    obsolete_cmd = commands.add_parser(
        "obsolete", help="list the data files that stored tables no longer need"
    )
    obsolete_cmd.set_defaults(command=_list_obsolete_files)
    obsolete_cmd.add_argument(
        "layer", nargs="+", help="a folder of stored tables, such as warehouse/bronze"
    )

    commands.add_parser(
        "list", help="name every job and say what it does"
    ).set_defaults(command=_list_jobs)

    run_cmd = commands.add_parser(
        "run", help="run one job on a dataset of Parquet tables"
    )
    run_cmd.set_defaults(command=_run_job)
    run_cmd.add_argument(
        "job",
        choices=list(all_jobs()),
        metavar="job",
        help="a name from 'touchline list'",
    )
    run_cmd.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    run_cmd.add_argument(
        "--work-dir", help="where a job that stores tables keeps them from run to run"
    )
    run_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="the day on which a history job acts"
    )
    run_cmd.add_argument(
        "--delivery",
        help="a name for this delivery; by default its content identifies it",
    )
    run_cmd.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load time to record; by default, now",
    )
    run_cmd.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
