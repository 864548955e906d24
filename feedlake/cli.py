"""CLI for running the pipeline, querying a warehouse, or running a named query. See ``feedlake --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedlake.definitions import discover_named_queries
from feedlake.layout import RECORD_TYPES
from feedlake.plans.catch_up import catch_up
from feedlake.plans.intake import ingest_folder
from feedlake.plans.refresh import RefreshReport, refresh, refresh_deliveries, resume
from feedlake.session import build_session
from feedlake.sinks.database import export_layers
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.folders import read_archive_folder, read_file_folder
from feedlake.sources.release import read_release_folder
from feedlake.sources.tables import (
    read_past_listing,
    read_table,
    stream_table,
    table_path,
)
from feedlake.streaming.archives import start_folder_refresh, start_refresh

# Exit code for a --strict run that completed with one or more failed archives.
EXIT_ARCHIVES_FAILED = 3


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.catalog_prefix)


def _refresh(options: argparse.Namespace) -> int | None:
    """Load archives, or deliveries of unpacked files, through bronze, silver and gold."""
    if options.unpacked:
        table = "landed_files"
        read_folder = read_file_folder
        load = refresh_deliveries
    else:
        table = "landed_archives"
        read_folder = read_archive_folder
        load = refresh
    spark = build_session()
    landed_df = (
        read_table(spark, options.source, table)
        if options.from_table
        else read_folder(spark, options.source)
    )
    failures = _report_failures(
        load(
            landed_df, _open_warehouse(options), options.run_id, guarded=options.guarded
        )
    )
    return EXIT_ARCHIVES_FAILED if failures and options.strict else None


def _intake(options: argparse.Namespace) -> None:
    """Ingest a folder of ZIP archives and standalone files into bronze, and log every file."""
    ingest_folder(options.source, _open_warehouse(options), options.run_id).groupBy(
        "kind", "state"
    ).count().show()


def _catch_up(options: argparse.Namespace) -> None:
    """Backfill historical releases that are new or have late-arriving records."""
    catch_up(
        read_past_listing(build_session(), options.data_dir), _open_warehouse(options)
    ).orderBy("release_date").show()


def _resume(options: argparse.Namespace) -> None:
    """Resume interrupted runs."""
    for report in resume(_open_warehouse(options)):
        _report_failures(report)


def _report_failures(report: RefreshReport) -> dict[str, int]:
    failures = report.failure_counts()
    print(
        f"run {report.run_id} finished; failed archives: {failures or 'none'}; details are in control.run_log"
    )
    return failures


def _watch(options: argparse.Namespace) -> None:
    """Incrementally load archives that have landed since the last run."""
    if options.from_table:
        archives_df = stream_table(build_session(), options.source, "landed_archives")
        start_refresh(
            archives_df, _open_warehouse(options), options.every
        ).awaitTermination()
    else:
        start_folder_refresh(
            options.source, _open_warehouse(options), options.every
        ).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over a warehouse, whose tables have names such as gold.enriched_products."""
    _open_warehouse(options).publish()
    _write_or_show(build_session().sql(options.statement), options.output)


def _export(options: argparse.Namespace) -> None:
    """Export a warehouse's layers to a database over JDBC."""
    exported = export_layers(
        _open_warehouse(options), options.jdbc_url, options.bronze_run_id
    )
    print("exported", ", ".join(exported) or "nothing")


def _split(options: argparse.Namespace) -> None:
    """Parse the text files of one unpacked release into the raw_ tables of a new data folder."""
    for record_type, df in zip(
        RECORD_TYPES, read_release_folder(build_session(), options.release_folder)
    ):
        df.write.parquet(table_path(options.data_dir, record_type.raw_table))


def _land(options: argparse.Namespace) -> None:
    """Load a folder of unpacked files into a data folder's landed_files table, for file-level reports."""
    read_file_folder(build_session(), options.source).write.parquet(
        table_path(options.data_dir, "landed_files")
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query over the input tables of a data folder."""
    query = discover_named_queries().get(options.name)
    if query is None:
        raise SystemExit(f"there is no query {options.name!r}; see 'feedlake list'")
    query_kwargs = {
        name: value
        for name in ("target", "keywords")
        if (value := getattr(options, name))
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no --{min(unsupported)}")
    _write_or_show(
        query(build_session(), options.data_dir, **query_kwargs), options.output
    )


def _list(_options: argparse.Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in sorted(discover_named_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlake", description="Tables and reports from drug listing feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if "warehouse" in positionals:
            subparser.add_argument(
                "--catalog-prefix",
                default="",
                help="goes before the namespaces in Spark's catalog",
            )
        return subparser

    refresh_cmd = add_command("refresh", _refresh, "source", "warehouse")
    for cmd in (refresh_cmd, add_command("intake", _intake, "source", "warehouse")):
        cmd.add_argument(
            "--run-id",
            help="a name for the run; repeating it does only what is missing",
        )
    refresh_cmd.add_argument(
        "--unpacked",
        action="store_true",
        help="the source holds text files, not ZIP files",
    )
    refresh_cmd.add_argument(
        "--guarded",
        action="store_true",
        help="hold back listings that would wipe out most of a table",
    )
    refresh_cmd.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_ARCHIVES_FAILED} if an archive failed",
    )
    add_command("resume", _resume, "warehouse")
    watch_cmd = add_command("watch", _watch, "source", "warehouse")
    watch_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look this often, as in '5 minutes'",
    )
    for cmd in (refresh_cmd, watch_cmd):
        cmd.add_argument(
            "--from-table",
            action="store_true",
            help="source is a data folder, not one of ZIP files",
        )
    query_cmd = add_command("query", _query, "name", "data_dir")
    query_cmd.add_argument(
        "--target",
        metavar="WAREHOUSE",
        help="keep the query's tables here, and go on from those there",
    )
    query_cmd.add_argument(
        "--keywords", nargs="+", help="what product_keyword_search looks for"
    )
    for cmd in (query_cmd, add_command("sql", _sql, "warehouse", "statement")):
        cmd.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing the first",
        )
    export_cmd = add_command("export", _export, "warehouse", "jdbc_url")
    export_cmd.add_argument(
        "--bronze-run-id", help="also append the bronze lines of this run"
    )
    add_command("split", _split, "release_folder", "data_dir")
    add_command("land", _land, "source", "data_dir")
    add_command("catch-up", _catch_up, "data_dir", "warehouse")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Exceptions propagate, so the process exits non-zero on error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    return options.run(options) or 0
