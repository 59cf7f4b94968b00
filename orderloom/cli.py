"""The command line: ``python -m orderloom <command>``. It exits with 0 on success, else with 1."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from orderloom import model
from orderloom.errors import LoadError
from orderloom.operators.columns import normalize_headers
from orderloom.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from orderloom.plans import merges, sales_summary
from orderloom.plans.erasure import erase_inactive_customers
from orderloom.plans.full_load import (
    ModelOptions,
    require_whole_warehouse,
    restart_full_load,
)
from orderloom.plans.recovery import (
    repair_constraints,
    replay_items,
    roll_back_partial_runs,
)
from orderloom.plans.run import as_batches, read_delivery, run_load, run_time
from orderloom.plans.silver import GEOGRAPHY_LINK_STRATEGIES
from orderloom.queries.catalogue import all_queries
from orderloom.session import build_session
from orderloom.sources.bronze import Bronze, new_run_id
from orderloom.sources.csv_files import ENCODING, NULL_TOKENS
from orderloom.sources.database import DatabaseWarehouse, credentials_from_environment
from orderloom.sources.delivery import FORMATS, Delivery
from orderloom.sources.lake import Lake
from orderloom.sources.run_log import INCREMENTAL
from orderloom.sources.warehouse import (
    CatalogWarehouse,
    ParquetWarehouse,
    PartitionedWarehouse,
    Warehouse,
)
from orderloom.streaming.loads import CsvToBronze

_LOCATION_HELP = {
    "lake": "folder for Bronze, quarantines, reports and journals",
    "warehouse": "a folder, catalog:DATABASE or a JDBC URL",
    "target": "where the result goes",
}

logger = logging.getLogger(__name__)


def open_warehouse(spark: SparkSession, address: str) -> Warehouse:
    """A warehouse by its address: a JDBC URL, ``catalog:DATABASE`` or a folder."""
    if address.startswith("jdbc:"):
        return DatabaseWarehouse(spark, address, credentials_from_environment())
    if address.startswith("catalog:"):
        return CatalogWarehouse(spark, address.removeprefix("catalog:"))
    return ParquetWarehouse(spark, address)


def _open_stores(spark: SparkSession, given: Namespace) -> tuple[Lake, Warehouse]:
    return Lake(spark, given.lake), open_warehouse(spark, given.warehouse)


def _build_delivery(given: Namespace) -> Delivery:
    return Delivery(
        given.input,
        given.format,
        given.by_position,
        given.encoding,
        null_tokens=given.null_token or NULL_TOKENS,
        date_formats=given.date_format or (),
        multi_line=given.multi_line,
        decimal_integers=given.decimal_integers,
    )


def load(spark: SparkSession, given: Namespace) -> None:
    """Land a delivery, rebuild the warehouse from it or append it, and log the run."""
    options = ModelOptions(given.link_places_by, enforce_limits=not given.ignore_limits)
    run_load(
        _build_delivery(given),
        *_open_stores(spark, given),
        mode=given.mode,
        run_ts=given.run_time,
        options=options,
        strict_dates=given.strict_dates,
    )


def restart(spark: SparkSession, given: Namespace) -> None:
    """Finish a GLOBAL load that stopped while it was replacing the warehouse."""
    if not restart_full_load(*_open_stores(spark, given)):
        print("No load is waiting to be finished.")


def merge(spark: SparkSession, given: Namespace) -> None:
    """Bring a delivery's new and changed members into the dimensions, keeping all stored ids."""
    lake, warehouse = _open_stores(spark, given)
    require_whole_warehouse(lake)
    raw = read_delivery(_build_delivery(given), lake, new_run_id())
    batches = normalize_headers(as_batches(raw, run_time(given.run_time)))
    merges.merge_dimensions(batches, lake, warehouse)
    if given.facts:
        if warehouse.exists(sales_summary.TABLE):
            sales_summary.refresh_sales_summary(batches, warehouse)
        merges.upsert_orders(batches, warehouse)
        merges.upsert_items(batches, warehouse)


def summarize(spark: SparkSession, given: Namespace) -> None:
    """Store the sales by month and product. Merging facts then keeps that summary current."""
    warehouse = open_warehouse(spark, given.warehouse)
    if not isinstance(warehouse, PartitionedWarehouse):
        raise LoadError("the summary needs a warehouse in a folder or the catalog")
    sales_summary.write_sales_summary(warehouse)


def erase(spark: SparkSession, given: Namespace) -> None:
    """Erase lapsed customers' personal details from Bronze and the customer dimension."""
    lake, warehouse = _open_stores(spark, given)
    require_whole_warehouse(lake)
    print(
        f"{erase_inactive_customers(lake.bronze, warehouse, given.cutoff).count()} customers have lapsed."
    )


def rollback(spark: SparkSession, given: Namespace) -> None:
    """Move the orders of runs that never stored their items to the quarantine."""
    lake, warehouse = _open_stores(spark, given)
    require_whole_warehouse(lake)
    roll_back_partial_runs(lake, warehouse)


def check(spark: SparkSession, given: Namespace) -> None:
    """Report broken primary and foreign keys, and fail if there are any."""
    lake, warehouse = _open_stores(spark, given)
    tables = warehouse.read_all()
    declared = model.SNOWFLAKE.values()
    keys = lake.report("primary_keys", primary_key_violations(tables, declared)).count()
    references = lake.report(
        "foreign_keys", foreign_key_violations(tables, declared)
    ).count()
    if keys or references:
        raise LoadError(
            f"{keys} bad keys and {references} missing parents; see the lake's reports"
        )


def repair(spark: SparkSession, given: Namespace) -> None:
    """Copy the warehouse to another without the rows that break a key or a reference."""
    lake, warehouse = _open_stores(spark, given)
    counts = repair_constraints(
        warehouse.read_all(), lake, open_warehouse(spark, given.target)
    )
    counts.orderBy("table_name").show(truncate=False)


def replay(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the item fact from the latest full delivery and all batches in Bronze."""
    lake, warehouse = _open_stores(spark, given)
    replay_items(lake.bronze, warehouse)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Copy Bronze's many batch loads to another lake as one load per order month."""
    Bronze(spark, given.lake).compact_batches_into(Bronze(spark, given.target))


def watch(spark: SparkSession, given: Namespace) -> None:
    """Land each CSV file that arrives in a folder in Bronze, exactly once."""
    inbox = _build_delivery(given)
    CsvToBronze(spark, given.lake, inbox).start(
        inbox.lines(spark.readStream), given.every
    ).awaitTermination()


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = all_queries()[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Load and tend the warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *places: str, **settings) -> Callable:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, **settings
        )
        sub.set_defaults(job=job)
        for place in places:
            sub.add_argument(f"--{place}", required=True, help=_LOCATION_HELP[place])
        return sub.add_argument

    def delivery_command(
        job: Callable, *places: str, formats: Sequence[str] = FORMATS
    ) -> Callable:
        option = command(job, *places)
        option("input", help="file or folder with the delivery")
        option("--format", default="csv", choices=formats)
        option("--encoding", default=ENCODING)
        option(
            "--by-position", action="store_true", help="ignore what the CSV headers say"
        )
        option(
            "--null-token",
            action="append",
            help="a spelling of null, instead of the usual ones",
        )
        option(
            "--date-format",
            action="append",
            help="a further date pattern, such as dd.MM.yyyy",
        )
        option(
            "--multi-line",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
        option(
            "--decimal-integers",
            action="store_true",
            help="read 4.0 as the whole number 4",
        )
        return option

    def loading_command(job: Callable) -> Callable:
        option = delivery_command(job, "lake", "warehouse")
        option(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO date and time; by default now",
        )
        return option

    option = loading_command(load)
    option("--mode", default=INCREMENTAL, help="GLOBAL or INCREMENTAL (the default)")
    option("--link-places-by", default="name", choices=list(GEOGRAPHY_LINK_STRATEGIES))
    option(
        "--ignore-limits",
        action="store_true",
        help="load values beyond the declared limits",
    )
    option("--strict-dates", action="store_true", help="fail on an unreadable date")
    command(restart, "lake", "warehouse")
    option = loading_command(merge)
    option(
        "--facts",
        action="store_true",
        help="also merge orders and items by their source ids",
    )
    command(check, "lake", "warehouse")
    command(repair, "lake", "warehouse", "target")
    command(replay, "lake", "warehouse")
    command(compact, "lake", "target")
    command(rollback, "lake", "warehouse")
    command(summarize, "warehouse")
    option = command(erase, "lake", "warehouse")
    option(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="who last ordered before this day lapses",
    )
    option = delivery_command(watch, "lake", formats=["csv"])
    option("--every", help='keep running at this interval, such as "1 minute"')

    queries = all_queries()
    menu = "\n".join(
        f"{name}: {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    option = command(
        query, epilog=menu, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    option(
        "name", choices=list(queries), metavar="NAME", help="one of the queries below"
    )
    option("--data", required=True, help="the folder of tables")
    option(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    given = _build_parser().parse_args(argv)
    try:
        given.job(spark or build_session(), given)
    except Exception as error:
        expected = isinstance(error, LoadError)
        logger.error("%s failed: %s", given.job.__name__, error, exc_info=not expected)
        return 1
    return 0
