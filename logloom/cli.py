"""The command line: ``python -m logloom COMMAND --help`` describes each command."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from logloom.operators.views import register_views
from logloom.plans import exporting, importing, maintenance
from logloom.session import build_session
from logloom.settings import DEFAULT_DAYS_TO_KEEP, DEFAULT_PATTERN, ImportSettings
from logloom.sources.log_folder import LogFolder
from logloom.sources.store import Snapshot, Store
from logloom.streaming import watcher


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    try:
        store = Store(build_session(args.local_cores), args.store)
        release = store.release
        args.run(store, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.error(str(error))
    if store.release != release and (leftovers := store.obsolete_folders()):
        print(
            f"Still on disk but unused: {len(leftovers)} folders. 'obsolete' lists them."
        )


def _import(store: Store, args: Namespace) -> None:
    """Import the new files of a folder, and print how many had which outcome."""
    folder = LogFolder(store.spark, args.folder)
    settings = _settings(args)
    if args.by_month:
        reports = importing.import_backlog(folder, store, settings)
    else:
        reports = [importing.import_files(folder, folder.list_files(), store, settings)]
    for report in reports:
        importing.summarize(report).show()
        for failed in report.filter("error IS NOT NULL").toLocalIterator():
            print(f"{failed.file_path}: {failed.error}")


def _watch(store: Store, args: Namespace) -> None:
    """Import a folder's files as they arrive, until interrupted."""
    folder = LogFolder(store.spark, args.folder)
    every = timedelta(seconds=args.every)
    query = watcher.watch(
        folder, store, args.checkpoint, _settings(args), every, args.batch_files
    )
    query.awaitTermination()


def _sql(store: Store, args: Namespace) -> None:
    """Run a SQL statement on the views v_syslog_msg and v_syslog_msg_stat, or their tables."""
    register_views(store, args.day_column)
    result = store.spark.sql(args.statement)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _adopt(store: Store, args: Namespace) -> None:
    """Start a store from tables exported as Parquet, keeping their ids."""
    maintenance.adopt(Snapshot(store.spark, args.snapshot), store)


def _expire(store: Store, args: Namespace) -> None:
    """Drop all but the newest days of messages, and print the days dropped."""
    for day in sorted(maintenance.expire_days(store, args.days_to_keep)):
        print(day)


def _purge(store: Store, args: Namespace) -> None:
    """Delete the stored messages of some hosts and apps."""
    maintenance.purge_excluded(store, args.names).groupBy().sum("removed_rows").show()


def _undo(store: Store, args: Namespace) -> None:
    """Withdraw the files imported in a period, so that they can be imported again."""
    maintenance.withdraw_files(store, args.start, args.end).groupBy().sum(
        "removed_rows"
    ).show()


def _export(store: Store, args: Namespace) -> None:
    """Write the messages as RFC 5424 files, and print how many had to be left out and why."""
    folder = LogFolder(store.spark, args.folder)
    exporting.export_messages(store, folder).groupBy("reason").count().show()


def _compact(store: Store, args: Namespace) -> None:
    """Merge the small files that frequent imports leave."""
    for table, partitions in maintenance.compact_store(store).items():
        print(f"{table}: {len(partitions)} partitions rewritten")


def _obsolete(store: Store, args: Namespace) -> None:
    """Print the store's folders that nothing reads any more. It deletes none of them."""
    for folder in store.obsolete_folders():
        print(folder)


def _settings(args: Namespace) -> ImportSettings:
    return ImportSettings(
        pattern=args.pattern,
        excluded=args.exclude,
        days_to_keep=args.days_to_keep,
        archive=args.archive,
        assumed_year=args.year,
        assumed_offset_minutes=args.offset_minutes,
        database_url=args.jdbc_url,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "logloom", description="Import, store and analyse syslog files."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Store, Namespace], None]) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("store", help="folder of the store; made by the first import")
        sub.add_argument(
            "--local-cores", type=int, help="run on this machine, on so many cores"
        )
        return sub

    batch, watch = command(_import), command(_watch)
    for sub in (batch, watch):
        sub.add_argument("folder", help="folder tree with the rolled-over log files")
        sub.add_argument(
            "--pattern", default=DEFAULT_PATTERN, help="default: %(default)s"
        )
        sub.add_argument("--exclude", nargs="+", default=(), metavar="HOST_OR_APP")
        sub.add_argument("--days-to-keep", type=int, default=DEFAULT_DAYS_TO_KEEP)
        sub.add_argument(
            "--archive", action="store_true", help="leave a .gz beside each file"
        )
        sub.add_argument("--year", type=int, help="year of RFC 3164 lines")
        sub.add_argument(
            "--offset-minutes", type=int, default=0, help="zone of RFC 3164 lines"
        )
        sub.add_argument("--jdbc-url", help="also load each batch into this database")
    batch.add_argument(
        "--by-month", action="store_true", help="work off a backlog, oldest first"
    )
    watch.add_argument("checkpoint", help="folder for the watcher's progress")
    watch.add_argument("--every", type=float, default=60, metavar="SECONDS")
    watch.add_argument("--batch-files", type=int, help="most files to import at once")

    sql = command(_sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--day-column", default="msg_date", help="what the views call the UTC day"
    )
    sql.add_argument("--rows", type=int, default=50, help="how many rows to print")
    sql.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    command(_adopt).add_argument(
        "snapshot", help="folder with one <table>.parquet per table"
    )
    command(_expire).add_argument("days_to_keep", type=int)
    command(_purge).add_argument("names", nargs="+", metavar="HOST_OR_APP")
    undo = command(_undo)
    undo.add_argument("start", type=datetime.fromisoformat, help="in UTC, included")
    undo.add_argument("end", type=datetime.fromisoformat, help="in UTC, not included")
    command(_export).add_argument("folder", help="an empty folder for the files")
    command(_compact)
    command(_obsolete)
    return parser
