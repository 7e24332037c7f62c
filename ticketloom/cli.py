"""Command-line interface to build or update a warehouse and run jobs, streams, reports, SQL and queries."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ticketloom import plans, queries
from ticketloom.learning.language_models import ChatEndpoint
from ticketloom.plans import intake
from ticketloom.plans.full_run import COMPRESSION, build_warehouse, update_warehouse
from ticketloom.plans.job import logger
from ticketloom.plans.knowledge import CURATED_ARTICLES
from ticketloom.plans.monitoring import GROWING_TABLES
from ticketloom.plans.reports import REPORTS, write_report
from ticketloom.plans.scoring import register_views
from ticketloom.session import get_spark
from ticketloom.sources import tables
from ticketloom.sources.json_files import read_json
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import articles, monitors, tickets
from ticketloom.streaming.runner import read_parquet_stream

# Maps each stream name to its start function and its source tables, one per input folder.
STREAMS = {
    "ticket_intake": (tickets.check_arriving_tickets, [tables.INCOMING_TICKETS]),
    "load_and_classify": (tickets.load_and_classify, [tables.SNAPSHOTS]),
    "latest_snapshots": (tickets.track_latest_snapshots, [tables.SNAPSHOTS]),
    "backlog_promotion": (tickets.promote_arriving_tickets, [tables.INQUIRIES]),
    "inflation_monitor": (monitors.monitor_inflation, [tables.SNAPSHOTS]),
    "cell_volumes": (
        monitors.track_cell_volumes,
        [tables.INQUIRIES, tables.CLASSIFICATIONS],
    ),
    "client_profiles": (monitors.track_client_profiles, [tables.INQUIRIES]),
    "instruction_alerts": (monitors.track_instruction_alerts, [tables.JUDGMENTS]),
    "article_state": (articles.follow_edit_log, [tables.ARTICLE_EVENTS]),
}
TABLES = {table.name: table for table in GROWING_TABLES}

_ROW_PARAMETERS = {"staged": tables.SNAPSHOTS, "new_tickets": tables.INQUIRIES}
_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[tables.Table]: lambda names: [TABLES[name] for name in names.split(",")],
}


def _iter_public_functions(package: ModuleType) -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                yield name, function


JOBS = {
    name: function
    for name, function in _iter_public_functions(plans)
    if hasattr(function, "is_job")
}
QUERIES = {
    name: function
    for name, function in _iter_public_functions(queries)
    if "data_dir" in function.__annotations__
}


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    base = tables.TableFolder(spark, options.input) if options.input else None
    return Warehouse.open(spark, options.warehouse, base)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=80)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    metrics = build_warehouse(
        spark, options.input, options.warehouse, options.run_time, options.compression
    )
    print(json.dumps(metrics, indent=2))


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.input:
        _open_warehouse(spark, options)
    metrics = update_warehouse(
        spark,
        options.delivery,
        options.warehouse,
        options.run_time,
        options.compression,
    )
    print(json.dumps(metrics, indent=2))


def _parse_job_argument(
    spark: SparkSession, parameter: inspect.Parameter, raw_value: str
) -> object:
    """Parse a job argument using the parameter's type annotation. DataFrame arguments are given as paths."""
    if parameter.name == "curated":
        return read_json(spark, raw_value, CURATED_ARTICLES)
    if parameter.name in _ROW_PARAMETERS:
        return spark.read.schema(_ROW_PARAMETERS[parameter.name].ddl).parquet(raw_value)
    declared_types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else [parameter.annotation]
    )
    if declared_types[0] not in _PARSERS:
        raise SystemExit(f"{parameter.name} can only be given from Python.")
    return _PARSERS[declared_types[0]](raw_value)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_args = {
        name: value for name, value in vars(options).items() if value is not None
    }
    job_args["warehouse"], job_fn = _open_warehouse(spark, options), JOBS[options.name]
    if options.delivery and options.delivery_id:
        job_args["delivery"] = spark.read.schema(tables.INCOMING_TICKETS.ddl).parquet(
            options.delivery
        )
    elif options.delivery and job_fn in (
        intake.append_snapshot_batch,
        intake.load_uncategorized_backlog,
    ):
        job_args |= {
            "path": options.delivery,
            "uncategorized": job_fn is intake.load_uncategorized_backlog,
        }
        job_fn = intake.stage_new_files
    if options.table:
        job_args["table"] = TABLES[options.table]
    if options.model:
        headers = {
            header: os.environ[env_var] for header, env_var in options.model_header
        }
        job_args["model"] = ChatEndpoint(*options.model, headers)

    parameters = inspect.signature(job_fn).parameters
    for name, raw_value in options.set:
        if name not in parameters:
            raise SystemExit(
                f"{options.name} has no parameter {name}, only {', '.join(parameters)}."
            )
        job_args[name] = _parse_job_argument(spark, parameters[name], raw_value)
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    if missing := required - job_args.keys():
        raise SystemExit(
            f"{options.name} also needs {', '.join(sorted(missing))}; see ticketloom job --help."
        )
    print(
        json.dumps(
            job_fn(
                **{name: job_args[name] for name in job_args.keys() & parameters.keys()}
            )
        )
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    write_report(warehouse, options.name)
    _write_or_show(warehouse.report(options.name), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_stream, source_tables = STREAMS[options.name]
    if len(options.folders) != len(source_tables):
        raise SystemExit(
            f"{options.name} needs one folder for each of: {', '.join(table.name for table in source_tables)}."
        )
    streams = [
        read_parquet_stream(spark, path, table, options.files_per_batch)
        for path, table in zip(options.folders, source_tables)
    ]
    start_stream(
        _open_warehouse(spark, options), *streams, every=options.every
    ).awaitTermination()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(_open_warehouse(spark, options))
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.input), options)


def _list_commands() -> None:
    streams = {name: start_stream for name, (start_stream, _) in STREAMS.items()}
    for command, functions in {
        "job": JOBS,
        "stream": streams,
        "query": QUERIES,
    }.items():
        for name, function in sorted(functions.items()):
            print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every job, stream and query")

    build = commands.add_parser(
        "build", help="build the whole warehouse, or resume a stopped build"
    )
    update = commands.add_parser(
        "update", help="take new tickets through a warehouse, from staging to exports"
    )
    update.add_argument(
        "--delivery",
        required=True,
        help="a Parquet file or folder; each file is taken once",
    )
    for command in (build, update):
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            required=True,
            help="repeat it to resume",
        )
        command.add_argument(
            "--compression",
            default=COMPRESSION,
            help="of the files handed over; none for plain",
        )

    job = commands.add_parser("job", help="run one job on a warehouse")
    job.add_argument("name", choices=sorted(JOBS), metavar="NAME")
    job.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now())
    job.add_argument("--path", help="the file or folder to import")
    job.add_argument(
        "--table",
        choices=[table.name for table in intake.INGESTIBLE_TABLES],
        help="where those files go",
    )
    job.add_argument("--delivery", help="a Parquet file or folder of incoming tickets")
    job.add_argument(
        "--delivery-id",
        help="stage the delivery once under this id, instead of each file once",
    )
    job.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help="a chat-completions endpoint and its model",
    )
    key_value_kwargs = {"nargs": 2, "action": "append", "default": []}
    job.add_argument(
        "--model-header",
        **key_value_kwargs,
        metavar=("HEADER", "VARIABLE"),
        help="send this environment variable",
    )
    job.add_argument(
        "--set",
        **key_value_kwargs,
        metavar=("PARAMETER", "VALUE"),
        help="any other parameter of the job",
    )
    job.add_argument(
        "--test-from",
        type=datetime.fromisoformat,
        help="tickets from then on test the classifier",
    )

    stream = commands.add_parser(
        "stream", help="keep a warehouse current from arriving Parquet files"
    )
    stream.add_argument("name", choices=sorted(STREAMS), metavar="NAME")
    stream.add_argument("folders", nargs="+")
    stream.add_argument(
        "--every",
        help='such as "1 minute"; without it the stream ends once it has caught up',
    )
    stream.add_argument("--files-per-batch", type=int)

    report = commands.add_parser(
        "report", help="write a report on a warehouse's current tables, and show it"
    )
    report.add_argument("name", choices=sorted(REPORTS))

    sql = commands.add_parser(
        "sql", help="run Spark SQL on a warehouse's tables and score rollups"
    )
    sql.add_argument("statement")

    query = commands.add_parser(
        "query", help="run a query on a folder of tables, which stays unchanged"
    )
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")

    handlers = {
        build: _build,
        update: _update,
        job: _job,
        stream: _stream,
        report: _report,
        sql: _sql,
        query: _query,
    }
    for command, handler in handlers.items():
        command.set_defaults(run=handler)
        command.add_argument(
            "--input",
            required=command in (build, query),
            help="a folder of NAME.parquet tables",
        )
    for command in (build, update, job, stream, report, sql):
        command.add_argument(
            "--warehouse", required=True, help="the folder that holds the warehouse"
        )
    for command in (report, sql, query):
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument("--show", type=int, default=20, metavar="ROWS")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_commands()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    options.run(get_spark(), options)
