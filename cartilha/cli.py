"""Set up a literacy lakehouse, ingest data, and run its jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from cartilha import jobs
from cartilha.bronze.compaction import TARGET_FILE_BYTES, compact_by_month
from cartilha.bronze.imports import IMPORTABLE_DATASETS, import_csv
from cartilha.bronze.tables import BRONZE_ASSESSMENTS, BRONZE_EVENTS
from cartilha.domain import RATE_SCALES
from cartilha.monitoring.audit import AUDIT_LOG
from cartilha.monitoring.volumes import record_table_volumes
from cartilha.plans.resume import STAGE_BY_TASK
from cartilha.plans.setup import set_up
from cartilha.plans.workflow import CatalogWorkflow, ExternalBronzeWorkflow, Workflow
from cartilha.quality.checks import enforce_checks
from cartilha.quality.errors import QualityGateError
from cartilha.quarantine.store import QUARANTINE
from cartilha.serving.remote import create_mongo_store
from cartilha.serving.stores import DocumentStore
from cartilha.session import build_session, materialize, releasing_scratch
from cartilha.silver.withdrawal import withdraw_load
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse

# Tables appended to in small batches, each with its timestamp column.
_COMPACTABLE = {
    "events": (BRONZE_EVENTS, "_ingestion_timestamp"),
    "assessments": (BRONZE_ASSESSMENTS, "_ingestion_timestamp"),
    "quarantine": (QUARANTINE, "ingestion_timestamp"),
    "audit": (AUDIT_LOG, "started_at"),
}
_WORKFLOWS = {
    "validated": Workflow,
    "raw": CatalogWorkflow,
    "external": ExternalBronzeWorkflow,
}
_DATA_HELP = "a lakehouse's root, a folder of Parquet exports, or catalog:PREFIX"


def _instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _create_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, options.lake, options.run_id, options.prefix)


def _create_document_store(options: argparse.Namespace) -> DocumentStore | None:
    return create_mongo_store(*options.mongodb) if options.mongodb else None


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the job's parameter defaults by name, excluding those that are None."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default not in (None, param.empty)
    }


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the layers, working directories, audit log and quarantine table."""
    set_up(_create_lakehouse(spark, options))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load plain or compressed CSV exports from any directory into bronze."""
    lake = _create_lakehouse(spark, options)
    set_up(lake)
    print(f"{import_csv(lake, options.dataset, options.path, options.rate_unit)} rows")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the pipeline on delivered data: bronze, silver, quality gate, gold and serving."""
    lake = _create_lakehouse(spark, options)
    flags = {
        name: True
        for name in ("incremental", "protect_coverage")
        if getattr(options, name)
    }
    workflow = _WORKFLOWS[options.bronze](
        lake, options.data or options.lake, _create_document_store(options), **flags
    )
    print(f"run id: {lake.run_id}")
    if options.task:
        workflow.run_task(options.task)
    else:
        workflow.run()


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the data ingested in a time range, and update silver and the marts."""
    inputs = open_inputs(spark, options.data or options.lake)
    affected = withdraw_load(
        _create_lakehouse(spark, options),
        inputs,
        options.start,
        options.end,
        options.reason,
    )
    affected.groupBy("action").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files of an append-only table."""
    spec, timestamp_column = _COMPACTABLE[options.table]
    compact_by_month(
        _create_lakehouse(spark, options).log(spec),
        timestamp_column,
        options.file_bytes,
    ).show()


def _volumes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record row counts for the main tables in the audit log, flagging unreadable tables."""
    record_table_volumes(_create_lakehouse(spark, options)).select(
        "task_name", "status", "rows_read"
    ).show(truncate=False)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job or report."""
    job = getattr(jobs, options.job)
    job_kwargs = {name: getattr(options, name) for name in _get_job_defaults(job)}
    if options.lake:
        job_kwargs["lake"] = _create_lakehouse(spark, options)
    if options.mongodb:
        job_kwargs["store"] = _create_document_store(options)
    result = job(spark, options.data, **job_kwargs)
    is_gate = "gate_passed" in result.columns
    if is_gate:
        result = materialize(result)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    if is_gate:
        enforce_checks(result.collect())


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _add_lake_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--lake", required=required, help="root folder of the lakehouse to write to"
    )
    parser.add_argument(
        "--run-id", help="name a run, or restart it (default: a new id)"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="prefix of the lakehouse's namespaces in the catalog",
    )


def _add_store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mongodb",
        nargs=2,
        metavar=("DATABASE", "URI_VARIABLE"),
        help="serve to MongoDB, whose connection string the executors find in that environment variable",
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--task",
        choices=STAGE_BY_TASK,
        help="run only this task of the run with --run-id",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="merge only new bronze batches into silver",
    )
    parser.add_argument(
        "--protect-coverage",
        action="store_true",
        help="hold back a load that covers less",
    )
    parser.add_argument(
        "--bronze",
        choices=_WORKFLOWS,
        default="validated",
        help="validate on the way into bronze, load raw and read by catalog name, or use the bronze tables of --data",
    )
    _add_store_option(parser)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    if "lake" in inspect.signature(job).parameters:
        _add_lake_options(parser, required=False)
    if "store" in inspect.signature(job).parameters:
        _add_store_option(parser)
    for name, default in _get_job_defaults(job).items():
        parse = _instant if isinstance(default, datetime) else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            default=default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartilha", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master (default: as spark-submit decides, else this machine)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for handler in (_setup, _import, _run, _withdraw, _compact, _volumes):
        name = handler.__name__.removeprefix("_")
        parsers[name] = _add_command(subparsers, name, handler)
        parsers[name].set_defaults(action=handler)
        _add_lake_options(parsers[name], required=True)

    parsers["import"].add_argument("dataset", choices=IMPORTABLE_DATASETS)
    parsers["import"].add_argument(
        "path", help="a CSV file, a folder of them, or a pattern"
    )
    parsers["import"].add_argument(
        "--rate-unit",
        choices=RATE_SCALES,
        default="fraction",
        help="of assessment rates",
    )
    for name in ("run", "withdraw"):
        parsers[name].add_argument(
            "--data", help=f"{_DATA_HELP} (default: the lakehouse itself)"
        )
    _add_run_options(parsers["run"])
    parsers["withdraw"].add_argument(
        "start", type=_instant, help="first instant of ingestion to withdraw"
    )
    parsers["withdraw"].add_argument("end", type=_instant, help="first instant to keep")
    parsers["withdraw"].add_argument(
        "--reason", default="", help="kept with the withdrawal"
    )
    parsers["compact"].add_argument("table", choices=_COMPACTABLE)
    parsers["compact"].add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="target size of a file",
    )

    job_parser = _add_command(subparsers, "job", _job)
    job_parser.set_defaults(action=_job, lake=None, mongodb=None)
    job_subparsers = job_parser.add_subparsers(
        dest="job", required=True, metavar="name"
    )
    for name in jobs.__all__:
        job = getattr(jobs, name)
        _add_job_options(_add_command(job_subparsers, name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if a quality gate fails, so a scheduler skips downstream tasks."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        with releasing_scratch(spark):
            options.action(spark, options)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
