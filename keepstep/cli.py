"""Command-line interface. Commands exit with code 1 on failures or findings so that a scheduler can act on them."""

import argparse
import importlib
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keepstep.checkpoints import Checkpoint
from keepstep.config import Config, ConfigError
from keepstep.errors import SyncError
from keepstep.functions.columns import column
from keepstep.jobs.catalogs import add_to_ignore_list
from keepstep.jobs.copy import Mode, copy_table
from keepstep.jobs.database import create_targets, preview_sync, sync_database
from keepstep.jobs.foreign_keys import foreign_key_status
from keepstep.jobs.monitoring import (
    check_databases,
    compare_tables,
    database_drift,
    reconcile_database,
)
from keepstep.operators.alerts import alert_findings
from keepstep.operators.history import reconstruct_copy_runs, find_failure_streaks
from keepstep.session import build_session
from keepstep.sources import FileSource, FolderTable
from keepstep.streaming.batches import read_file_stream
from keepstep.streaming.changes import catch_up_with_deletes, sync_stream
from keepstep.streaming.events import apply_change_events

Command = Callable[[SparkSession, argparse.Namespace], bool]

_MAX_DISPLAY_ROWS = 100

_LOG_VIEWS = {
    "steps": lambda log_df: log_df.orderBy("log_id", ascending=False),
    "runs": lambda log_df: reconstruct_copy_runs(log_df).orderBy(
        "first_log_id", ascending=False
    ),
    "failing": lambda log_df: find_failure_streaks(log_df).orderBy("failing_since"),
}


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_findings(findings_df: DataFrame, arguments: argparse.Namespace) -> bool:
    """Write or show the findings, and return True if there are none."""
    with Checkpoint(findings_df) as checkpoint:
        _write_or_show(checkpoint.rows, arguments)
    return not checkpoint.count


def _init(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Create an empty target for each source table that has none."""
    config = Config(spark, arguments.config)
    source = config.database(arguments.source)
    folder = config.folder_of(arguments.target)
    targets = create_targets(
        source, lambda name: config.place_for(arguments.target, name), config.control()
    )
    print(f"{len(targets)} targets are ready in {folder}")
    return True


def _copy(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Copy one table."""
    config = Config(spark, arguments.config)
    options = config.table_options(arguments.target, arguments.table)
    options |= {
        name: getattr(arguments, name)
        for name in ("delete", "mode")
        if getattr(arguments, name)
    }
    options["exclude"] = [*options.get("exclude", ()), *arguments.exclude]
    source = config.source_database(arguments.source).table(arguments.table)
    print(
        copy_table(
            source,
            config.target(arguments.target, arguments.table),
            config.control(),
            **options,
        )
    )
    return True


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Copy every table of the target database, then check its foreign keys."""
    config = Config(spark, arguments.config)
    result = sync_database(
        config.source_database(arguments.source),
        config.database(arguments.target),
        config.control(),
        only_failed=arguments.retry,
        delete=arguments.delete,
        suspend_keys=arguments.suspend_keys,
        table_options=config.copy_options(arguments.target),
    )
    _write_or_show(result.report(), arguments)
    for problem in result.key_problems():
        print(f"keepstep: {problem}", file=sys.stderr)
    return result.is_ok


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Show the mode in which a sync would copy each table, or why it would refuse to."""
    config = Config(spark, arguments.config)
    source = config.database(arguments.source)
    target = config.database(arguments.target)
    preview_df = preview_sync(
        source,
        target,
        config.control(),
        table_options=config.copy_options(arguments.target),
    )
    _write_or_show(preview_df, arguments)
    return preview_df.filter("mode IS NULL").isEmpty()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Merge the Parquet files of changed rows that arrive in a folder into one table."""
    config = Config(spark, arguments.config)
    source = config.database(arguments.source).table(arguments.table)
    target = config.target(arguments.target, arguments.table)
    control = config.control()
    settings = config.table_options(arguments.target, arguments.table)
    changes_df = read_file_stream(
        spark, arguments.inbox, source.spec().stored_schema
    ).drop(*settings.get("exclude", ()))
    options = {"quarantine": settings.get("quarantine"), "every": arguments.every}
    if arguments.delete or settings.get("delete"):
        catch_up_with_deletes(
            changes_df, source, target, control, arguments.progress, **options
        )
    else:
        sync_stream(
            changes_df, source.name, target, control, arguments.progress, **options
        ).awaitTermination()
    return True


def _events(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Apply the Parquet files of writes and deletes that arrive in a folder to one table, without its source."""
    config = Config(spark, arguments.config)
    target = config.target(arguments.target, arguments.table)
    control = config.control()
    settings = config.table_options(arguments.target, arguments.table)
    schema = FileSource(spark, arguments.inbox).spec().stored_schema
    events_df = read_file_stream(spark, arguments.inbox, schema).drop(
        *settings.get("exclude", ())
    )
    options = {"quarantine": settings.get("quarantine"), "every": arguments.every}
    apply_change_events(
        events_df,
        column(arguments.delete_flag),
        arguments.feed,
        target,
        control,
        arguments.progress,
        **options,
    ).awaitTermination()
    return True


def _check(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Count both databases, then report count differences, stale copies and schema drift."""
    config = Config(spark, arguments.config)
    source = config.database(arguments.source)
    target = config.database(arguments.target)
    control = config.control()
    reconcile_database(source, target, control)
    drift_df = database_drift(source, target, config.ignore_list().read())
    return _report_findings(
        alert_findings(control.table(), drift_df, control.clock()), arguments
    )


def _check_all(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Check every database that names its source, with the drift between their stored snapshots."""
    config = Config(spark, arguments.config)
    state = config.control(), config.snapshots(), config.ignore_list().read()
    return _report_findings(
        check_databases(config.copies(), *state, refresh=arguments.refresh), arguments
    )


def _accept_drift(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Accept the present schema differences, so that only new ones are reported."""
    config = Config(spark, arguments.config)
    ignore_list = config.ignore_list()
    drift_df = database_drift(
        config.database(arguments.source),
        config.database(arguments.target),
        ignore_list.read(),
    )
    print(
        f"{add_to_ignore_list(ignore_list, drift_df, config.control().clock())} differences accepted"
    )
    return True


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """List the rows in which one table differs from its source."""
    config = Config(spark, arguments.config)
    source, target = (
        config.database(name).table(arguments.table)
        for name in (arguments.source, arguments.target)
    )
    exclude = config.table_options(arguments.target, arguments.table).get("exclude", ())
    return _report_findings(
        compare_tables(source, target, config.control(), exclude), arguments
    )


def _keys(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Show which foreign keys a relational target enforces, and the orphans that keep the others suspended."""
    config = Config(spark, arguments.config)
    status_df = foreign_key_status(config.database(arguments.target), config.control())
    _write_or_show(status_df, arguments)
    return status_df.filter("NOT enforced").isEmpty()


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Rewrite a table in a folder in key order, gathering the small files that many merges leave."""
    target = Config(spark, arguments.config).target(arguments.target, arguments.table)
    if not isinstance(target, FolderTable):
        raise ConfigError(
            f"{target.name} is not kept in a folder; compact it with its own system's tools"
        )
    print(f"{target.compact()} rows now lie in {len(target.files())} files")
    return True


def _status(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Show the control table, failed copies first."""
    control_df = Config(spark, arguments.config).control().table()
    _write_or_show(control_df.orderBy("is_ok", "target_table"), arguments)
    return control_df.filter("NOT is_ok").isEmpty()


def _log(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Show the audit log: its steps, whole runs, or the tables that keep failing."""
    _write_or_show(
        _LOG_VIEWS[arguments.view](Config(spark, arguments.config).control().log()),
        arguments,
    )
    return True


def _plan(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run a ready-made plan on a folder of hub tables."""
    module_name, _, function_name = arguments.name.partition(".")
    try:
        plan = getattr(
            importlib.import_module(f"keepstep.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ConfigError(f"There is no plan {arguments.name}") from None
    _write_or_show(plan(spark, arguments.data_dir), arguments)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepstep", description="Keep copies of tables in step with their sources."
    )
    parser.add_argument(
        "--config",
        default="keepstep.toml",
        help="the configuration file (default: %(default)s)",
    )
    parser.add_argument(
        "--output",
        help=f"write all rows to this new Parquet folder instead of showing {_MAX_DISPLAY_ROWS}",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    source, target, table, deletes = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "source", help="the source database's name in the configuration"
    )
    target.add_argument(
        "target", help="the target database's name in the configuration"
    )
    table.add_argument("table", help="the table's name")
    deletes.add_argument(
        "--delete",
        action="store_true",
        help="also remove the rows that the source has dropped",
    )

    add_command("init", _init, source, target)
    copy = add_command("copy", _copy, source, target, table, deletes)
    copy.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="further columns to leave out",
    )
    copy.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        help="use this mode instead of choosing one",
    )
    sync = add_command("sync", _sync, source, target, deletes)
    sync.add_argument(
        "--retry",
        action="store_true",
        help="copy only the tables that failed last time",
    )
    sync.add_argument(
        "--suspend-keys",
        action="store_true",
        help="drop the target's foreign keys during the load",
    )
    add_command("preview", _preview, source, target)
    stream = add_command("stream", _stream, source, target, table, deletes)
    stream.add_argument(
        "inbox",
        help="the folder in which the files arrive, with the source table's columns",
    )
    stream.add_argument(
        "progress", help="the folder in which the stream saves its progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    events = add_command("events", _events, target, table)
    events.add_argument(
        "inbox", help="the folder in which the files arrive; it must hold at least one"
    )
    events.add_argument(
        "progress", help="the folder in which the stream saves its progress"
    )
    events.add_argument(
        "--delete-flag",
        default="is_delete",
        metavar="COLUMN",
        help="the column that marks a delete",
    )
    events.add_argument(
        "--feed",
        default="feed",
        metavar="NAME",
        help="the name under which its deletes are kept",
    )
    events.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    add_command("check", _check, source, target)
    add_command("check-all", _check_all).add_argument(
        "--refresh", action="store_true", help="renew even fresh snapshots"
    )
    add_command("accept-drift", _accept_drift, source, target)
    add_command("diff", _diff, source, target, table)
    add_command("keys", _keys, target)
    add_command("compact", _compact, target, table)
    add_command("status", _status)
    add_command("log", _log).add_argument(
        "view", nargs="?", default="steps", choices=list(_LOG_VIEWS)
    )
    plan = add_command("plan", _plan)
    plan.add_argument("name", help="module and function, such as schemas.schema_drift")
    plan.add_argument("data_dir", help="the folder that holds the hub's Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        return 0 if arguments.command(build_session(), arguments) else 1
    except SyncError as error:
        print(f"keepstep: {error}", file=sys.stderr)
        return 1
