"""Command-line interface: `python -m wardhouse --help`. Exits with status 1 if a quality gate or check fails."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.catalog import jobs
from wardhouse.functions.sql import in_list
from wardhouse.ingestion import clustering, stages
from wardhouse.ingestion.loader import DEFAULT_SOURCE_SYSTEM, Loader
from wardhouse.ingestion.supersession import supersede, supersede_by_load
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.plans import build
from wardhouse.plans.checked_build import BuildReport, check_models, write_checked_marts
from wardhouse.plans.scheduled import GATES, ScheduledRun
from wardhouse.quality import gates
from wardhouse.quality.checks import ChecksFailedError
from wardhouse.session import build_session
from wardhouse.sources.schemas import OPTIONAL_TABLES, SCHEMAS
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import flatten, live_bundles
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.streaming import aggregates, measures
from wardhouse.streaming.job import RawStreamSource, StreamJob
from wardhouse.streaming.landing import FileIngestion
from wardhouse.streaming.subscriptions import TopicSubscriptions
from wardhouse.terminology import releases
from wardhouse.terminology.value_sets import Terminology

MAX_DISPLAY_ROWS = 60

# Options accepted by some catalog jobs, keyed by parameter name.
JOB_OPTIONS = {
    "target": {"help": "the warehouse that the job's tables go to"},
    "model_path": {"help": "a new folder for the fitted model"},
    "lab_system": {"help": "the code system of laboratory tests"},
    "oid": {"help": "the value set of a registry"},
    "years": {"help": "the years to backfill", "nargs": "+", "type": int},
    "strict": {"help": "fail on any unreadable value", "action": "store_true"},
}

STREAM_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "current_bundles": aggregates.CurrentBundles,
    "daily_encounters": aggregates.DailyEncounters,
    "load_quality": aggregates.LoadQuality,
    "latest_hba1c": lambda warehouse: aggregates.LatestHba1c(
        warehouse, Terminology.of(warehouse)
    ),
    "cms122_status": lambda warehouse: measures.Cms122Status(
        warehouse, Terminology.of(warehouse)
    ),
    "ed_admissions": lambda warehouse: measures.EdAdmissions(
        warehouse, Terminology.of(warehouse)
    ),
    "notifications": TopicSubscriptions,
}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _period(args: Namespace) -> Period | None:
    return (
        Period(*args.period) if args.period else args.year and Period.of_year(args.year)
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _run_stream_job(job: StreamJob, source_df: DataFrame, args: Namespace) -> None:
    if args.every:
        job.start(source_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source_df)


def _finalize_report(report: BuildReport) -> None:
    for outcome in report.outcomes:
        print(
            f"{outcome.model:25} {outcome.status:8} {'' if outcome.row_count is None else outcome.row_count}"
        )
    report.raise_on_errors()


def put(args: Namespace) -> None:
    """Copy an export's JSON files into the three stage folders, routing them by file name."""
    copied_count = stages.copy_to_stages(
        build_session(), args.export, stages.stage_folders(args.stages)
    )
    print(f"{copied_count} new files")


def load_terminology(args: Namespace) -> None:
    """Replace the value sets and the crosswalk with the CSV files of a release."""
    warehouse = _open_warehouse(args)
    releases.install_release(
        releases.read_release(warehouse.spark, args.release), warehouse
    )


def load_table(args: Namespace) -> None:
    """Replace one of the optional tables with Parquet data."""
    warehouse = _open_warehouse(args)
    warehouse.replace(
        args.name, warehouse.spark.read.schema(SCHEMAS[args.name]).parquet(args.parquet)
    )


def ingest(args: Namespace) -> None:
    """Load new files from the stage folders into the raw tables and flag superseded documents."""
    warehouse = _open_warehouse(args)
    load_ids = Loader(warehouse, args.source_system).ingest(
        stages.stage_folders(args.stages)
    )
    _show(warehouse.read("load_manifest").where(in_list("load_id", load_ids)))
    print(f"{supersede(warehouse).count()} documents superseded")


def flag_replaced(args: Namespace) -> None:
    """Flag documents superseded by any later load, or by one specified load."""
    warehouse = _open_warehouse(args)
    superseded_df = (
        supersede_by_load(warehouse, args.load_id)
        if args.load_id
        else supersede(warehouse)
    )
    print(f"{superseded_df.count()} documents superseded")


def gate(args: Namespace) -> None:
    """Run one quality gate against the current state of the warehouse."""
    warehouse = _open_warehouse(args)
    if args.name == "raw_gate":
        checks = gates.check_raw(
            warehouse.read("raw_bundles"), args.rows or gates.RAW_ROW_BOUNDS
        )
    else:
        observations_df = flatten(live_bundles(warehouse), gates.STAGING_INPUT)
        checks = gates.check_staging(
            observations_df, args.rows or gates.OBSERVATION_ROW_BOUNDS
        )
    print(json.dumps(gates.enforce_gate(args.name, checks)))


def recluster(args: Namespace) -> None:
    """Rewrite the raw tables clustered by source file."""
    warehouse = _open_warehouse(args)
    for stage in stages.STAGES:
        clustering.recluster(warehouse, stage)


def build_models(args: Namespace) -> None:
    """Build the staging views and the marts, testing each model before its downstream models."""
    warehouse = _open_warehouse(args)
    terminology = Terminology.of(warehouse)
    staged = build.write_staging(live_bundles(warehouse), warehouse, args.lab_system)
    _finalize_report(
        write_checked_marts(
            staged, terminology, warehouse, _period(args) or DEFAULT_PERIOD, args.strict
        )
    )


def test_models(args: Namespace) -> None:
    """Run the declared checks against the latest build of each model."""
    _finalize_report(check_models(_open_warehouse(args)))


def run(args: Namespace) -> None:
    """Run the scheduled pipeline once, from stages to marts. Reuse a run id to resume that run."""
    ScheduledRun(
        Loader(_open_warehouse(args), args.source_system),
        stages.stage_folders(args.stages),
        args.run_id,
        _period(args) or DEFAULT_PERIOD,
        tuple(args.raw_rows),
        tuple(args.observation_rows),
        args.lab_system,
    ).attempt(args.waive)


def watch(args: Namespace) -> None:
    """Ingest files from a landing folder as a stream."""
    job = FileIngestion(Loader(_open_warehouse(args), args.source_system), args.landing)
    _run_stream_job(job, job.source(), args)


def stream(args: Namespace) -> None:
    """Incrementally update a table from raw rows that arrive as Parquet files."""
    job = STREAM_JOBS[args.table](_open_warehouse(args))
    source = RawStreamSource(job.warehouse.spark, args.feed)
    _run_stream_job(
        job,
        (
            stages.raw_rows(source)
            if isinstance(job, TopicSubscriptions)
            else source.read()
        ),
        args,
    )


def sql(args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse's tables and staging views and show the result."""
    warehouse = _open_warehouse(args)
    build.register_views(warehouse)
    _show(warehouse.spark.sql(args.statement))


def run_job(args: Namespace) -> None:
    """Run a catalog job on a warehouse or on a folder of Parquet tables."""
    job = jobs()[args.name]
    cli_options = {name: getattr(args, name) for name in JOB_OPTIONS} | {
        "period": _period(args)
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := set(options) - set(inspect.signature(job).parameters):
        sys.exit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    result_df = job(build_session(), args.tables, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def list_jobs(_: Namespace) -> None:
    """List the jobs in the catalog."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardhouse", description="A clinical warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *folders: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        for folder in folders:
            command.add_argument(folder, help=f"the {folder} folder")
        return command

    add_command("put", put, "export", "stages")
    add_command("load-terminology", load_terminology, "warehouse", "release")
    add_command("load-table", load_table, "warehouse", "parquet").add_argument(
        "name", choices=OPTIONAL_TABLES
    )
    ingest_cmd = add_command("ingest", ingest, "warehouse", "stages")
    add_command("supersede", flag_replaced, "warehouse").add_argument("--load-id")
    gate_cmd = add_command("gate", gate, "warehouse")
    gate_cmd.add_argument("name", choices=GATES)
    gate_cmd.add_argument("--rows", nargs=2, type=int, metavar=("MIN", "MAX"))
    add_command("recluster", recluster, "warehouse")
    build_cmd = add_command("build", build_models, "warehouse")
    build_cmd.add_argument(
        "--keep-going",
        dest="strict",
        action="store_false",
        help="also build what follows a failure",
    )
    add_command("test", test_models, "warehouse")
    run_cmd = add_command("run", run, "warehouse", "stages")
    run_cmd.add_argument("--run-id", required=True)
    run_cmd.add_argument(
        "--waive",
        choices=GATES,
        action="append",
        default=[],
        help="a gate that has halted the run",
    )
    for option, bounds in (
        ("--raw-rows", gates.RAW_ROW_BOUNDS),
        ("--observation-rows", gates.OBSERVATION_ROW_BOUNDS),
    ):
        run_cmd.add_argument(
            option, nargs=2, type=int, default=bounds, metavar=("MIN", "MAX")
        )
    watch_cmd = add_command("watch", watch, "warehouse", "landing")
    stream_cmd = add_command("stream", stream, "warehouse", "feed")
    stream_cmd.add_argument("table", choices=STREAM_JOBS)
    add_command("sql", sql, "warehouse").add_argument("statement")
    job_cmd = add_command("job", run_job)
    job_cmd.add_argument("name", choices=jobs(), metavar="name")
    job_cmd.add_argument("tables", help="a warehouse, or a folder of <table>.parquet")
    job_cmd.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    for name, option_kwargs in JOB_OPTIONS.items():
        job_cmd.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    add_command("jobs", list_jobs)

    for command in (ingest_cmd, run_cmd, watch_cmd):
        command.add_argument("--source-system", default=DEFAULT_SOURCE_SYSTEM)
    for command in (build_cmd, run_cmd):
        command.add_argument(
            "--lab-system",
            default=LAB_SYSTEM,
            help="the code system of laboratory tests",
        )
    for command in (build_cmd, run_cmd, job_cmd):
        period_group = command.add_mutually_exclusive_group()
        period_group.add_argument(
            "--year",
            type=int,
            help=f"the measurement year, by default {DEFAULT_PERIOD}",
        )
        period_group.add_argument(
            "--period", nargs=2, type=date.fromisoformat, metavar=("START", "END")
        )
    for command in (watch_cmd, stream_cmd):
        command.add_argument(
            "--every",
            help="an interval such as '5 minutes'; by default it stops when caught up",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except (gates.GateFailedError, ChecksFailedError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
