"""Load, model, check and explore quarterly financial statements in a warehouse folder."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filinglake.functions.periods import quarter_label
from filinglake.operators import explore, profiling
from filinglake.operators.casting import repair_rows
from filinglake.plans import (
    documents,
    end_to_end,
    explorer,
    loading,
    maintenance,
    models,
)
from filinglake.plans.backfill import QUARTERS_PER_BATCH, Backfill
from filinglake.plans.compaction import TARGET_BYTES, compact_raw_tables
from filinglake.plans.corrections import apply_corrections
from filinglake.plans.reports import REPORTS, run_report
from filinglake.queries import all_queries
from filinglake.schemas import COLUMN_TYPES, TABLE_KINDS, QUARTER_COLUMN, STATEMENTS
from filinglake.session import SHUFFLE_PARTITIONS_SETTING, build_session
from filinglake.sizing import estimate_shuffle_partitions
from filinglake.sources import exports, folders, tables
from filinglake.sources.delimited import raw_rows
from filinglake.sources.storage import Storage
from filinglake.sources.warehouse import MissingTableError, Warehouse, collect_quarters
from filinglake.streaming.jobs import load_files

# Exit statuses. A crash gives 1, as in any Python program.
BAD_REQUEST = 2
CHECKS_FAILED = 3
NO_USABLE_ARCHIVE = 4


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status for a scheduler to act on."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (explorer.RequestError, MissingTableError) as error:
        print(error, file=sys.stderr)
        return BAD_REQUEST


def _run(options: argparse.Namespace) -> int:
    """Go all the way from a folder of archives to checked facts and marts."""
    warehouse = _warehouse(options)
    archives = _require_input_files(
        folders.read_archives(warehouse.spark, options.folder)
    )
    marts = end_to_end.run_pipeline(warehouse, archives)
    return NO_USABLE_ARCHIVE if marts.skipped_quarters else _get_exit_code(marts.report)


def _ingest(options: argparse.Namespace) -> int:
    """Load one quarter's archives into the raw tables."""
    warehouse = _warehouse(options)
    archives = folders.read_archives(warehouse.spark, options.folder)
    _require_input_files(
        archives.filter(
            col(QUARTER_COLUMN) == quarter_label(options.year, options.quarter)
        )
    )
    load = loading.ingest_quarter(warehouse, archives, options.year, options.quarter)
    return NO_USABLE_ARCHIVE if load.log.isEmpty() else 0


def _backfill(options: argparse.Namespace) -> None:
    """Load the archives of every quarter that no earlier backfill has finished."""
    warehouse = _warehouse(options)
    archives = _require_input_files(
        folders.read_archives(warehouse.spark, options.folder)
    )
    Backfill(warehouse, archives).run(options.quarters_per_wave)


def _load(options: argparse.Namespace) -> None:
    """Load a folder of extracted text files, replacing their quarters in the raw tables."""
    warehouse = _warehouse(options)
    blocks = _require_input_files(
        folders.read_text_blocks(warehouse.spark, options.folder)
    )
    loading.load_landed(warehouse, blocks, collect_quarters(blocks))


def _watch(options: argparse.Namespace) -> None:
    """Add each text file that lands in a folder to the raw tables, exactly once."""
    warehouse = _warehouse(options)
    files = folders.stream_data_files(warehouse.spark, options.folder)
    load_files(warehouse, files, options.interval).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files that repeated loads leave in the raw tables."""
    compact_raw_tables(_warehouse(options), options.target_bytes)


def _load_json(options: argparse.Namespace) -> None:
    """Load a folder of JSON filings as documents and as facts."""
    warehouse = _warehouse(options)
    files = _require_input_files(
        folders.read_json_files(warehouse.spark, options.folder)
    )
    documents.load_documents(warehouse, files)
    documents.load_document_facts(warehouse, files)


def _type(options: argparse.Namespace) -> None:
    """Turn the raw tables into typed ones, setting bad rows aside."""
    warehouse = _warehouse(options)
    raw = {kind: warehouse.read(tables.RAW[kind]) for kind in TABLE_KINDS}
    if options.repair:
        raw = {
            kind: repair_rows(rows, COLUMN_TYPES[kind]) for kind, rows in raw.items()
        }
    loading.type_tables(warehouse, raw, options.quarters)


def _build(options: argparse.Namespace) -> int:
    """Rebuild and check the facts and marts from the typed tables."""
    warehouse = _warehouse(options)
    marts = end_to_end.rebuild_models(warehouse)
    if options.store_wide_mart:
        models.rebuild_wide_mart(warehouse, models.read_fact_tables(warehouse))
    return _get_exit_code(marts.report)


def _correct(options: argparse.Namespace) -> None:
    """Merge a folder of corrected filings into the typed tables, facts and submissions."""
    warehouse = _warehouse(options)
    blocks = _require_input_files(
        folders.read_text_blocks(warehouse.spark, options.folder)
    )
    raw = {kind: raw_rows(blocks, kind) for kind in TABLE_KINDS}
    if not warehouse.exists(tables.SUBMISSIONS.batches):
        maintenance.seed_submissions(warehouse, *warehouse.read_typed("sub"))
    apply_corrections(warehouse, raw, options.load_id)
    maintenance.upsert_submissions(warehouse, raw["sub"], options.load_id)


def _refresh(options: argparse.Namespace) -> None:
    """Update refreshed_metrics for the filings that new quarters touch; at first, build it all."""
    warehouse = _warehouse(options)
    num, pre = warehouse.read_typed("num", "pre")
    if warehouse.exists(tables.REFRESHED_FILINGS.batches):
        maintenance.refresh_metrics(warehouse, num, pre, options.quarters)
    else:
        maintenance.seed_metrics(warehouse, num, pre)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over everything that has been built."""
    warehouse = _warehouse(options)
    explorer.publish_tables(warehouse, named_in=options.text)
    if options.save_as:
        result = explorer.save_table(
            warehouse, options.save_as, options.text, options.namespace
        )
    else:
        result = explorer.run_sql(
            warehouse, options.text, options.namespace, may_write=options.allow_commands
        )
    with explorer.request_errors():
        _output_result(result, options)


def _search(options: argparse.Namespace) -> None:
    """Find a statement's facts by company name; % and _ are wildcards."""
    warehouse = _warehouse(options)
    _output_result(
        explorer.search_facts(warehouse, options.statement, options.text), options
    )


def _report(options: argparse.Namespace) -> None:
    """Run an analysis or audit on the typed tables."""
    _output_result(run_report(_warehouse(options), options.name), options)


def _query(options: argparse.Namespace) -> None:
    """Try any job or analysis on a dataset of Parquet tables, without changing it."""
    spark = _create_session(options.dataset)
    _output_result(all_queries()[options.name](spark, options.dataset), options)


def _create_session(*inputs: str) -> SparkSession:
    spark = build_session()
    stored_bytes = sum(Storage(spark, folder).size(folder) for folder in inputs)
    spark.conf.set(
        SHUFFLE_PARTITIONS_SETTING, estimate_shuffle_partitions(spark, stored_bytes)
    )
    return spark


def _warehouse(options: argparse.Namespace) -> Warehouse:
    delivered = [options.folder] if "folder" in options else []
    spark = _create_session(options.warehouse, *delivered)
    return Warehouse(spark, options.warehouse, options.catalog_prefix)


def _require_input_files(files: DataFrame) -> DataFrame:
    """A mistyped folder must not pass for a load, let alone replace a quarter with nothing."""
    if files.isEmpty():
        raise explorer.RequestError(
            "The folder has no such files whose path names the quarter"
        )
    return files


def _get_exit_code(report: DataFrame) -> int:
    return (
        0
        if report.filter(col("status").isin("fail", "error")).isEmpty()
        else CHECKS_FAILED
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        exports.write_csv(result, options.csv)
    elif options.json:
        exports.write_json(result, options.json)
    elif options.count:
        profiling.count_rows(result).show()
    elif options.describe:
        profiling.describe(result).show(len(result.columns), truncate=False)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filinglake", description=__doc__)
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def add(
        function: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        purpose = inspect.getdoc(function)
        command = commands.add_parser(
            name, parents=shared, help=purpose.replace("%", "%%"), description=purpose
        )
        command.set_defaults(command=function)
        return command

    warehouse = _build_warehouse_parser()
    source = _build_source_parser()
    output = _build_output_parser()
    add(_run, warehouse, source)
    ingest = add(_ingest, warehouse, source)
    ingest.add_argument("year", type=int)
    ingest.add_argument("quarter", type=int, choices=(1, 2, 3, 4))
    backfill = add(_backfill, warehouse, source)
    backfill.add_argument("--quarters-per-wave", type=int, default=QUARTERS_PER_BATCH)
    add(_load, warehouse, source)
    watch = add(_watch, warehouse, source)
    watch.add_argument(
        "--interval", help='keep running and look this often, such as "5 minutes"'
    )
    compact = add(_compact, warehouse)
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="per file"
    )
    add(_load_json, warehouse, source)
    typing = add(_type, warehouse)
    typing.add_argument(
        "--quarters", nargs="+", metavar="YYYYqN", help="by default, all"
    )
    typing.add_argument(
        "--repair", action="store_true", help="accept (1,250.00) and the like"
    )
    build = add(_build, warehouse)
    build.add_argument(
        "--store-wide-mart", action="store_true", help="otherwise it is a view"
    )
    correct = add(_correct, warehouse, source)
    correct.add_argument(
        "load_id", help="names the load in the change log; reuse it for a rerun"
    )
    refresh = add(_refresh, warehouse)
    refresh.add_argument("quarters", nargs="+", metavar="YYYYqN")
    sql = add(_sql, warehouse, output)
    sql.add_argument("text")
    sql.add_argument(
        "--namespace", default=tables.RAW_NAMESPACE, help=", ".join(tables.NAMESPACES)
    )
    sql.add_argument(
        "--save-as", metavar="TABLE", help="also keep the result as a table"
    )
    sql.add_argument(
        "--allow-commands", action="store_true", help="such as DESCRIBE or INSERT"
    )
    search = add(_search, warehouse, output)
    search.add_argument("text", nargs="?", default=explore.DEFAULT_SEARCH)
    search.add_argument("--statement", choices=STATEMENTS, default="BS")
    report = add(_report, warehouse, output)
    report.add_argument("name", choices=REPORTS, metavar="name", help="%(choices)s")
    query = add(_query, output)
    query.add_argument("dataset", help="a folder with base_num.parquet and the like")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def _build_warehouse_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("warehouse", help="the root folder of the tables")
    options.add_argument(
        "--catalog-prefix", default="", help="goes before the database names"
    )
    return options


def _build_source_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "folder", help="the delivered files; each path names its quarter"
    )
    return options


def _build_output_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    choice = options.add_mutually_exclusive_group()
    shown = explore.PREVIEW_ROWS["all_columns"]
    choice.add_argument(
        "--rows", type=int, default=shown, help="show this many rows of the result"
    )
    choice.add_argument("--count", action="store_true", help="count the result")
    choice.add_argument(
        "--describe", action="store_true", help="summarise its numeric columns"
    )
    choice.add_argument(
        "--csv", metavar="FOLDER", help="export all of it to a new folder"
    )
    choice.add_argument(
        "--json", metavar="FOLDER", help="export all of it to a new folder"
    )
    return options
