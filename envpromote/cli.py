"""Promote the structure and content of CMS databases between environments."""

import json
import logging
import sys
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from envpromote import queries
from envpromote.common.locations import Location
from envpromote.common.session import build_session
from envpromote.errors import PromotionError
from envpromote.model import CONFIRMATION_WORD, ENV, ROW_TABLES
from envpromote.operators.validation import CRITICAL
from envpromote.plans import backups, repairs
from envpromote.plans.audit import audit_promotion
from envpromote.plans.catalogs import promote_catalog
from envpromote.plans.fleet import gate_fleet_release, promote_fleet, restore_fleet
from envpromote.plans.full import promote_full
from envpromote.plans.replace import replace_content
from envpromote.plans.run import Outcome
from envpromote.plans.schema import promote_schema
from envpromote.plans.scripts import load_script
from envpromote.plans.sequences import PromotionStep, promote_in_sequence
from envpromote.plans.workspace import Workspace
from envpromote.queries.defaults import DEV, PROD, STAGING
from envpromote.sources.archives import Archive
from envpromote.sources.databases import Database
from envpromote.sources.fleet import Fleet
from envpromote.sources.fleet_releases import ReleasedFleet, open_fleet
from envpromote.streaming import feeds
from envpromote.streaming.jobs import read_inbox

# Exit code 1 is reserved for unhandled Python exceptions.
EXIT_REFUSED = 2
EXIT_FAILED = 3

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "log-counts": feeds.log_counts,
    "import-progress": feeds.import_progress,
    "snapshot-registry": feeds.snapshot_registry,
    "reference-check": feeds.reference_check,
    "content-sync": partial(feeds.content_sync, sources=(DEV, STAGING), target=PROD),
}

Command = Callable[[Fleet, Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 if refused, 3 if validation fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="[%(asctime)s] %(message)s")
    logging.getLogger("envpromote").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        fleet = open_fleet(build_session(options.master), options.data, options.tables)
        return options.command(fleet, options)
    except PromotionError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _build_parser() -> ArgumentParser:
    read_parser = ArgumentParser(add_help=False)
    read_parser.add_argument(
        "--data", required=True, help="folder with the fleet's tables"
    )
    read_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    read_parser.add_argument(
        "--quiet", action="store_true", help="print results, but no progress"
    )
    read_parser.set_defaults(tables=ROW_TABLES)
    write_parser = ArgumentParser(add_help=False, parents=[read_parser])
    write_parser.add_argument(
        "--workspace", required=True, help="folder for all that is written"
    )
    write_parser.add_argument(
        "--tables", nargs="+", default=ROW_TABLES, help="the row tables to use"
    )
    site_parser = ArgumentParser(add_help=False, parents=[write_parser])
    site_parser.add_argument(
        "--databases", type=Path, help="TOML file that names live databases"
    )
    promotion_parser = ArgumentParser(add_help=False, parents=[site_parser])
    promotion_parser.add_argument("source")
    promotion_parser.add_argument("target")
    promotion_parser.add_argument(
        "--run-id", help="name of the run; give it again to resume"
    )

    parser = ArgumentParser(prog="envpromote", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, parent: ArgumentParser, *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=command.__doc__)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("schema", _schema, promotion_parser)
    add_command("full", _run_full, promotion_parser)
    replace_parser = add_command("replace", _run_replace, promotion_parser)
    replace_parser.add_argument("--confirm", help=f"has to be {CONFIRMATION_WORD}")
    fleet_parser = add_command("fleet", _fleet, write_parser)
    fleet_parser.add_argument(
        "--restore", metavar="BACKUP", help="roll back to this backup instead"
    )
    fleet_parser.add_argument(
        "--gate", action="store_true", help="refuse or restore unfit targets"
    )
    catalog_parser = add_command("catalog", _run_catalog, write_parser)
    catalog_parser.add_argument("source", nargs="?")
    catalog_parser.add_argument("target", nargs="?")
    sequence_parser = add_command("sequence", _run_sequence, write_parser)
    step_kwargs = {
        "nargs": 3,
        "metavar": ("MODE", "SOURCE", "TARGET"),
        "required": True,
    }
    sequence_parser.add_argument(
        "--step", action="append", help="one promotion; give several", **step_kwargs
    )
    sequence_parser.add_argument(
        "--confirm", help=f"{CONFIRMATION_WORD}, if a step replaces content"
    )
    add_command("repair", _run_repair, write_parser)
    add_command("renumber", _run_renumber, site_parser, "source", "target")
    add_command("load", _run_load, site_parser, "script")
    add_command("backup", _run_backup, site_parser, "env")
    restore_parser = add_command("restore", _run_restore, site_parser, "env", "backup")
    restore_parser.add_argument(
        "--drop-extra", action="store_true", help="drop the tables made since"
    )
    audit_parser = add_command("audit", _run_audit, site_parser, "env", "backup")
    audit_parser.add_argument("--policy", choices=("wide", "narrow"), default="wide")
    follow_parser = add_command("follow", _run_stream, write_parser)
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument("inbox", help="folder in which Parquet files arrive")
    follow_parser.add_argument(
        "--every", help="keep running, with a batch this often: '30 seconds'"
    )
    query_parser = add_command("query", _run_query, read_parser)
    query_parser.add_argument(
        "name", choices=sorted(queries.get_available_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--workspace", help="report on what has been published there"
    )
    query_parser.add_argument(
        "--out", help="new folder for the whole result, instead of a preview"
    )
    return parser


def _open_released_fleet(fleet: Fleet, options: Namespace) -> ReleasedFleet:
    root = Location(fleet.spark, options.workspace)
    return ReleasedFleet(fleet.spark, options.data, root, fleet.row_tables)


def _open_workspace(fleet: Fleet, options: Namespace) -> Workspace:
    if options.databases is None:
        return Workspace.over_fleet(_open_released_fleet(fleet, options))
    settings = tomllib.loads(options.databases.read_text("utf-8"))
    databases = {env: Database(fleet.spark, **settings[env]) for env in settings}
    return Workspace.over_databases(databases, Location(fleet.spark, options.workspace))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _save_report(report_df: DataFrame, options: Namespace) -> int:
    """Write the full report, then print a preview and the output path."""
    report_dir = (
        Location(report_df.sparkSession, options.workspace) / "reports"
    ).fresh("report")
    _show(report_dir.write(report_df))
    print(report_dir.path)
    return 0


def _report_outcome(outcome: Outcome) -> int:
    _show(outcome.report)
    print(json.dumps(outcome.status, indent=2))
    return EXIT_FAILED if outcome.failed else 0


def _schema(fleet: Fleet, options: Namespace) -> int:
    """Promote the structure and keep every row of the target."""
    workspace = _open_workspace(fleet, options)
    return _report_outcome(
        promote_schema(workspace, options.source, options.target, options.run_id)
    )


def _run_full(fleet: Fleet, options: Namespace) -> int:
    """Promote structure and content, and keep the target's system tables."""
    workspace = _open_workspace(fleet, options)
    env_pair = (options.source, options.target)
    return _report_outcome(
        promote_full(workspace, *env_pair, fleet.policies, options.run_id)
    )


def _run_replace(fleet: Fleet, options: Namespace) -> int:
    """Replace all content and files, and keep the target's users and settings."""
    workspace = _open_workspace(fleet, options)
    env_pair = (options.source, options.target)
    outcome = replace_content(
        workspace, *env_pair, fleet.policies, options.confirm, options.run_id
    )
    return _report_outcome(outcome)


def _fleet(fleet: Fleet, options: Namespace) -> int:
    """Carry out the latest content promotion requested for every target."""
    released_fleet = _open_released_fleet(fleet, options)
    if options.restore:
        restore_fleet(released_fleet, Location(fleet.spark, options.restore))
        return 0
    return _report_outcome(
        (gate_fleet_release if options.gate else promote_fleet)(released_fleet)
    )


def _run_catalog(fleet: Fleet, options: Namespace) -> int:
    """Promote the whole structure to one target, or to all for which that is requested."""
    report_df = promote_catalog(
        _open_released_fleet(fleet, options), options.source, options.target
    )
    return _save_report(report_df, options)


def _run_sequence(fleet: Fleet, options: Namespace) -> int:
    """Run several promotions, each on what the one before it published."""
    steps = (PromotionStep(*step, options.confirm) for step in options.step)
    report_df = promote_in_sequence(_open_released_fleet(fleet, options), steps)
    report_df.orderBy("step", desc("moment")).show(
        2 * len(options.step), truncate=False
    )
    failed_df = report_df.filter(
        (col("moment") == "after") & (col("severity") == CRITICAL)
    )
    return 0 if failed_df.isEmpty() else EXIT_FAILED


def _run_repair(fleet: Fleet, options: Namespace) -> int:
    """Apply the delete rules to the dangling references of all environments."""
    result = repairs.repair_references(_open_released_fleet(fleet, options))
    _show(result.report.groupBy("action").count())
    print(result.quarantine.path)
    return 0


def _run_renumber(fleet: Fleet, options: Namespace) -> int:
    """Export the source's content under ids that are free in the target."""
    workspace = _open_workspace(fleet, options)
    result = repairs.renumber_colliding_ids(workspace, options.source, options.target)
    _show(result.id_map.groupBy("table_name").count())
    print(result.export.folder.path)
    return 0


def _run_load(fleet: Fleet, options: Namespace) -> int:
    """Load a script of inserts into new content tables, and quarantine what fails."""
    schemas = {name: df.drop(ENV).schema for name, df in fleet.tables().items()}
    script = Location(fleet.spark, options.script)
    result = load_script(
        _open_workspace(fleet, options), script, schemas, fleet.policies.narrow
    )
    _show(result.counts)
    print(result.quarantine.path)
    return 0


def _run_backup(fleet: Fleet, options: Namespace) -> int:
    """Write and verify a full backup of an environment."""
    workspace = _open_workspace(fleet, options)
    archive = workspace.back_up(workspace.store.read(options.env))
    _show(backups.inspect_archive(archive))
    print(archive.folder.path)
    return 0


def _run_restore(fleet: Fleet, options: Namespace) -> int:
    """Roll an environment back to a backup."""
    workspace = _open_workspace(fleet, options)
    backup = Location(fleet.spark, options.backup)
    previous_state = workspace.store.read(options.env)
    restored_state = backups.restore(workspace, options.env, backup, options.drop_extra)
    # Live databases do not retain a previous release to compare against.
    if options.databases is None:
        _show(
            backups.build_restore_report(
                Archive.open(backup).read(), previous_state, restored_state
            )
        )
    return 0


def _run_audit(fleet: Fleet, options: Namespace) -> int:
    """Prove that protected tables still equal a backup, and count broken references."""
    backup = Location(fleet.spark, options.backup)
    policy = fleet.policies[options.policy]
    audit = audit_promotion(
        _open_workspace(fleet, options), options.env, backup, policy
    )
    _show(audit.preservation)
    _show(audit.orphans.groupBy("table_name", "column_name", "parent_table").count())
    return 0 if audit.preservation.filter(~col("preserved")).isEmpty() else EXIT_FAILED


def _run_stream(fleet: Fleet, options: Namespace) -> int:
    """Bring a stream's table up to date with its inbox, once or for good."""
    batch_df, build_job = STREAMS[options.stream](fleet)
    stream_df = read_inbox(Location(fleet.spark, options.inbox), batch_df.schema)
    job = build_job(
        stream_df, Location(fleet.spark, options.workspace) / "streams" / options.stream
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    print(f"{options.stream}: {job.table.read().count()} rows")
    return 0


def _run_query(fleet: Fleet, options: Namespace) -> int:
    """Run a report, or rehearse a job without changing anything."""
    release = options.workspace and _open_released_fleet(fleet, options).release
    query = queries.get_available_queries()[options.name]
    result_df = query(fleet.spark, options.workspace if release else options.data)
    if options.out:
        Location(fleet.spark, options.out).write(result_df)
    else:
        _show(result_df)
    return 0
