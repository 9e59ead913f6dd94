"""Command-line interface. Each command runs one Spark application against a lake and exits with 1 on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from chargemart import catalog
from chargemart.analytics import headlines
from chargemart.datasets import API_RESPONSES, DATASETS, LANDED_FILES
from chargemart.errors import ChargemartError
from chargemart.ingest.archive import archive_run, read_run_folders
from chargemart.ingest.export import RAW_SCHEMA, export_run
from chargemart.ingest.fetch import (
    fetch_and_store,
    abandon_scans,
    plan_retries,
    plan_scans,
)
from chargemart.ingest.landing import ingest
from chargemart.ingest.load import load_run
from chargemart.ingest.scans import require_complete
from chargemart.operators.runs import select_run
from chargemart.plans.build import build_warehouse, open_warehouse
from chargemart.plans.handover import (
    MARTS_SCHEMA,
    archive_and_load,
    export_marts,
    read_marts,
)
from chargemart.plans.refresh import refresh
from chargemart.session import build_session
from chargemart.sources.database import open_database
from chargemart.sources.lake import Lake
from chargemart.sources.web import PageClient
from chargemart.warehouse.marts import MARTS

log = logging.getLogger(__name__)

# Use standard quoting and disable trimming, since two keys may differ only by a trailing space.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Lake subdirectory for the embedded database, used when a local session has no database configured.
_EMBEDDED_DATABASE = "database"
_FOLDERS_HELP = "read plain files under ROOT/DATASET/RUN_DATE"


def _output_results(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.save(
            args.save, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        rows.show(args.show, truncate=False)


def _cmd_fetch(lake: Lake, args: Namespace) -> bool:
    """Fetch today's run of a dataset from its API and write its pages and manifests to the raw zone."""
    dataset = DATASETS[args.dataset]
    if args.failed:
        planned_scans = plan_retries(lake, dataset, args.run_date)
    else:
        planned_scans = plan_scans(
            lake.spark, dataset, args.url or [dataset.url(args.id)], args.run_date
        )
    client = PageClient(connections=args.connections)
    responses = fetch_and_store(
        lake, planned_scans, args.max_pages, args.expect_rows, client.send
    )
    scans = ingest(responses, lake, max_pages=args.max_pages)
    scans.show(truncate=False)
    require_complete(scans)
    return True


def _cmd_give_up(lake: Lake, args: Namespace) -> bool:
    """Remove the failed scans from a run so that it can be loaded without their sources."""
    scans = plan_retries(lake, DATASETS[args.dataset], args.run_date)
    scans.show(truncate=False)
    abandon_scans(lake, scans)
    return True


def _read_landed_files(lake: Lake, args: Namespace) -> DataFrame:
    if args.folders:
        return read_run_folders(lake.spark, args.folders, args.dataset, args.run_date)
    return lake.read_or_empty(LANDED_FILES)


def _cmd_archive(lake: Lake, args: Namespace) -> bool:
    """Back up a landed run as plain files."""
    archive_run(
        _read_landed_files(lake, args), args.destination, args.dataset, args.run_date
    )
    return True


def _cmd_load(lake: Lake, args: Namespace) -> bool:
    """Validate a landed run against its manifests and load it into its raw table."""
    return load_run(
        _read_landed_files(lake, args),
        lake,
        args.dataset,
        args.run_date,
        args.all_fields,
    ).accepted


def _cmd_build(lake: Lake, args: Namespace) -> bool:
    """Rebuild the marts from the raw tables, and run the data tests."""
    charges = (
        select_run(lake.raw_charges(), args.run_date)
        if args.latest or args.run_date
        else lake.raw_charges()
    )
    return build_warehouse(
        charges, lake.raw_hospitals(), lake, strict=args.strict
    ).status.passed


def _refresh(lake: Lake, args: Namespace) -> bool:
    """Land, back up and load the latest fetched runs, then rebuild and test the marts."""
    responses = lake.read_or_empty(API_RESPONSES)
    return refresh(
        responses, lake, args.destination, args.latest, args.all_fields
    ).status.passed


def _cmd_export_run(lake: Lake, args: Namespace) -> bool:
    """Export one stored raw run to the relational database."""
    with open_database(lake.spark, lake.folder(_EMBEDDED_DATABASE)) as database:
        export_run(
            lake,
            database.in_schema(args.schema),
            DATASETS[args.dataset],
            args.run_date,
            args.all_fields,
        )
    return True


def _cmd_export_marts(lake: Lake, args: Namespace) -> bool:
    """Export the four stored marts to the relational database."""
    with open_database(lake.spark, lake.folder(_EMBEDDED_DATABASE)) as database:
        export_marts(lake, database, args.schema)
    return True


def _cmd_hand_over(lake: Lake, args: Namespace) -> bool:
    """Back up a run stored as plain files and load it directly into the relational database."""
    with open_database(lake.spark, lake.folder(_EMBEDDED_DATABASE)) as database:
        result = archive_and_load(
            database,
            args.folders,
            args.destination,
            args.dataset,
            args.run_date,
            args.schema,
        )
    return result.accepted


def _print_findings(marts: Iterable[DataFrame]) -> None:
    hospitals, drgs, fact, report = marts
    findings = {
        "Widest charge spread": headlines.top_drgs_by_charge_spread(report),
        "Cost by rating tier": headlines.cost_by_rating(fact, hospitals),
        "Costliest states": headlines.costliest_states(report, hospitals),
        "Top charge outliers": headlines.charge_outliers(fact, hospitals, drgs),
    }
    for title, df in findings.items():
        print(title)
        df.show(truncate=False)


def _cmd_findings(lake: Lake, args: Namespace) -> bool:
    """Print the four headline analyses of the stored marts."""
    if args.schema:
        with open_database(lake.spark, lake.folder(_EMBEDDED_DATABASE)) as database:
            _print_findings(read_marts(database, args.schema).values())
    else:
        _print_findings(map(lake.read, MARTS))
    return True


def _cmd_sql(lake: Lake, args: Namespace) -> bool:
    """Run a Spark SQL query over the raw tables, staging views and stored marts."""
    open_warehouse(lake)
    _output_results(lake.spark.sql(args.statement), args)
    return True


def _cmd_query(lake: Lake, args: Namespace) -> bool:
    """Run a predefined query; use the "list" command to see the available names."""
    options = {"out_dir": args.out} if catalog.writes_tables(args.name) else {}
    _output_results(catalog.QUERIES[args.name](lake.spark, lake.root, **options), args)
    return True


def _parse_iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _add_run_date_option(parser: ArgumentParser) -> None:
    parser.add_argument("dataset", choices=DATASETS)
    parser.add_argument("--run-date", help="the run's day (default: the latest)")


def _add_all_fields_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--all-fields",
        action="store_true",
        help="keep unknown fields instead of rejecting them",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chargemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Lake, Namespace], bool]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("lake", help="folder of the tables")
        subparser.set_defaults(job=job)
        return subparser

    fetch_parser = add_command("fetch", _cmd_fetch)
    fetch_parser.add_argument("dataset", choices=DATASETS)
    source_group = fetch_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--id", help="the publisher's id for the edition to pull")
    source_group.add_argument(
        "--url", action="append", help="address of a source; may be given several times"
    )
    source_group.add_argument(
        "--failed", action="store_true", help="fetch the failed scans of a run again"
    )
    fetch_parser.add_argument(
        "--run-date",
        type=_parse_iso_date,
        help="the run's day (default: today, or the latest that has failures)",
    )
    fetch_parser.add_argument(
        "--max-pages",
        type=int,
        default=0,
        help="pages per source for a trial, which never loads",
    )
    fetch_parser.add_argument(
        "--connections", type=int, default=8, help="requests under way at a time"
    )
    fetch_parser.add_argument(
        "--expect-rows", type=int, help="fail unless exactly this many records arrive"
    )

    _add_run_date_option(add_command("give-up", _cmd_give_up))

    archive_parser = add_command("archive", _cmd_archive)
    _add_run_date_option(archive_parser)
    archive_parser.add_argument("destination", help="folder or bucket of the backup")
    archive_parser.add_argument("--folders", metavar="ROOT", help=_FOLDERS_HELP)

    load_parser = add_command("load", _cmd_load)
    _add_run_date_option(load_parser)
    _add_all_fields_option(load_parser)
    load_parser.add_argument("--folders", metavar="ROOT", help=_FOLDERS_HELP)

    build_parser = add_command("build", _cmd_build)
    build_parser.add_argument(
        "--latest", action="store_true", help="build from the newest charge run alone"
    )
    build_parser.add_argument("--run-date", help="build from this charge run alone")
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable numbers; don't quarantine them",
    )

    refresh_parser = add_command("refresh", _refresh)
    _add_all_fields_option(refresh_parser)
    refresh_parser.add_argument("destination", help="folder or bucket of the backup")
    refresh_parser.add_argument(
        "--latest", action="store_true", help="build from the newest charge run alone"
    )

    export_parser = add_command("export-run", _cmd_export_run)
    _add_run_date_option(export_parser)
    export_parser.add_argument(
        "--all-fields",
        action="store_true",
        help="also export the unknown fields that loads have kept",
    )
    export_parser.add_argument("--schema", default=RAW_SCHEMA)

    add_command("export-marts", _cmd_export_marts).add_argument(
        "--schema", default=MARTS_SCHEMA
    )

    hand_over_parser = add_command("hand-over", _cmd_hand_over)
    _add_run_date_option(hand_over_parser)
    hand_over_parser.add_argument("folders", metavar="ROOT", help=_FOLDERS_HELP)
    hand_over_parser.add_argument("destination", help="folder or bucket of the backup")
    hand_over_parser.add_argument("--schema", default=RAW_SCHEMA)

    add_command("findings", _cmd_findings).add_argument(
        "--schema", help="read the marts from this schema of the database"
    )

    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("name", choices=catalog.QUERIES, metavar="name")
    query_parser.add_argument(
        "--out", help="folder for the tables that the query stores"
    )
    _add_output_options(query_parser)

    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        print(
            "\n".join(f"{name:31} {catalog.summary(name)}" for name in catalog.QUERIES)
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return 0 if args.job(Lake(build_session(), args.lake), args) else 1
    except ChargemartError as error:
        log.error("%s", error)
        return 1
