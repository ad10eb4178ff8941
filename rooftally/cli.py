"""The command line."""

from __future__ import annotations

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rooftally.analytics import cities, dashboard, figures, market, olap
from rooftally.audit import reports as audit_reports
from rooftally.catalog import get_named_queries
from rooftally.etl.clean import CleaningRules, run_cleaning
from rooftally.etl.extract import run_extraction
from rooftally.etl.job import StageFailed, run_etl
from rooftally.etl.register import SalesRegister
from rooftally.operators.segments import luxury_thresholds
from rooftally.plans.storage import join_path, list_names
from rooftally.plans.workspace import Workspace
from rooftally.quality.batch_report import write_audit_reports, write_batch_reports
from rooftally.quality.profile import write_profile
from rooftally.quality.summary import write_quality_report
from rooftally.schemas import ROW_NO
from rooftally.session import build_session
from rooftally.sources import feeds
from rooftally.streaming.aggregates import DailyCounts, UniqueListings
from rooftally.streaming.arrivals import Arrivals
from rooftally.streaming.ingest import LuxuryAlerts, RegisterIngest
from rooftally.warehouse.constraints import ConstraintError
from rooftally.warehouse.deliveries import DeliveryConflict, append_delivery
from rooftally.warehouse.explorer import SqlExplorer
from rooftally.warehouse.layout import (
    CITY,
    FACT_TABLE,
    PROPERTY_TYPE,
    SEGMENT,
    SEGMENTED_LAYOUT,
    SOURCE,
    BASE_LAYOUT,
    Layout,
)
from rooftally.warehouse.loading import DEFAULT_DATABASE, LoadError, Warehouse
from rooftally.warehouse.model import build_star
from rooftally.warehouse.relabelling import resegment
from rooftally.warehouse.star import Star

SECRET_ENV_VAR = "ROOFTALLY_PSEUDONYM_SECRET"

_USER_FACING_ERRORS = (
    StageFailed,
    ConstraintError,
    DeliveryConflict,
    LoadError,
    AnalysisException,
    FileExistsError,
)


class CommandError(Exception):
    """A failure that a one-line message explains."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        result = options.run(build_session(options.master), options)
    except (CommandError, *_USER_FACING_ERRORS) as error:
        print(error, file=sys.stderr)
        return 1
    result.show(options.rows, truncate=False)
    return 0


def _etl(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the batch job from the raw feeds to a loaded warehouse and its figure tables."""
    workspace = _build_workspace(spark, options)
    warehouse = _build_warehouse(workspace, SEGMENTED_LAYOUT, options)
    return run_etl(
        _build_feeds(options),
        workspace,
        warehouse,
        _build_cleaning_rules(),
        options.resume,
    ).row_counts()


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn the raw feeds into canonical listings, without cleaning or loading anything."""
    with _build_workspace(spark, options) as workspace:
        run_extraction(_build_feeds(options), workspace)
    return (
        workspace.audit.read_this_run()
        .select("source", "output_rows")
        .orderBy("source")
    )


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean canonical listings and model them as a star, without extracting or loading anything."""
    with _build_workspace(spark, options) as workspace:
        clean = run_cleaning(
            feeds.read_listings(spark, options.listings),
            workspace,
            _build_cleaning_rules(),
        )
        return build_star(clean, workspace).row_counts()


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fully refresh the warehouse from a star that is delivered as Parquet or CSV."""
    delivery = _load_star(spark, options.star)
    with _build_workspace(spark, options) as workspace:
        warehouse = _build_warehouse(workspace, delivery.layout, options)
        warehouse.refresh(delivery, workspace.audit)
    return warehouse.star().row_counts()


def _append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean a delivery of listings and add it to a standing warehouse, exactly once."""
    warehouse = Warehouse.open(spark, options.warehouse, to_write=True)
    listings = feeds.read_listings(spark, options.listings)
    with _build_workspace(spark, options) as workspace:
        append_delivery(
            run_cleaning(listings, workspace, _build_cleaning_rules()),
            warehouse,
            options.delivery,
            workspace,
            listings,
        )
    return warehouse.star().row_counts()


def _resegment(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give each country of a warehouse with stored segments one luxury threshold, and relabel its facts."""
    with _build_workspace(spark, options) as workspace:
        resegment(
            Warehouse.open(spark, options.warehouse, to_write=True), workspace.audit
        )
    return workspace.audit.read_this_run().selectExpr(
        "output_rows AS facts", "flagged_values AS changed"
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a batch of the register's add, change and delete records to the table of current sales."""
    register = SalesRegister(spark, join_path(options.output, "sales"))
    register.merge(feeds.read_british_register(spark, options.uk), options.batch)
    return register.current()


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export all tables of a warehouse as CSV."""
    star = _load_star(spark, options.warehouse)
    star.to_csv(options.output)
    return star.row_counts()


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the tables of a report on a warehouse and show its main one."""
    star = _load_star(spark, options.warehouse)
    workspace = _build_workspace(spark, options)
    selection = dashboard.Selection(
        options.country, options.city, options.type, options.segment, options.price
    )
    reports = {
        "dashboard": lambda: dashboard.refresh_dashboard(star, workspace, selection)[
            "headline"
        ],
        "selection": lambda: dashboard.export_selection(
            star, workspace.path("exports", "selection"), selection
        ),
        "cities": lambda: cities.refresh_city_dashboard(
            star, workspace, options.city, options.type
        )["kpi"],
        "exploration": lambda: cities.write_exploration(star, workspace)["sections"],
        "figures": lambda: figures.write_figure_tables(star, workspace)["top_cities"],
        "olap": lambda: workspace.store(olap.build_workbook(star), "reports", "olap"),
        "daily": lambda: workspace.store(
            market.daily_counts(star), "reports", "daily_counts"
        ),
        "pairs": lambda: workspace.store(
            cities.pair_plot(star), "reports", "pair_plot"
        ),
    }
    return reports[options.report]()


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a statement over a warehouse's tables and its wide view real_estate."""
    answer = SqlExplorer(spark, _load_star(spark, options.warehouse)).ask(
        options.statement
    )
    if answer.error is not None:
        raise CommandError(answer.error)
    return answer.rows


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the data-quality profile of some listings."""
    return write_profile(
        feeds.read_listings(spark, options.listings), _build_workspace(spark, options)
    )["columns"]


def _quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """Summarise the nulls, blanks, duplicates and outliers of any tables or CSV files."""
    datasets = {
        path: feeds.read_table_or_csv(spark, path).drop(ROW_NO)
        for path in options.paths
    }
    return write_quality_report(datasets, _build_workspace(spark, options))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the step table and funnel of the output folder's audit log, or of JSON logs, and show the runs."""
    workspace = _build_workspace(spark, options)
    steps = _read_audit_steps(workspace, options)
    write_audit_reports(steps, workspace)
    return audit_reports.summarize_runs(steps).orderBy("started_at")


def _summarize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write all reports on the batch run in the output folder: quality, audit, daily series and pair plot."""
    workspace = _build_workspace(spark, options)
    return write_batch_reports(workspace, _read_audit_steps(workspace, options))


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    arrivals = Arrivals(options.arrivals, options.files_per_batch, options.interval)
    home = join_path(options.output, "streams", options.job)
    if options.job == "register":
        job = RegisterIngest(spark, home)
        running = job.start(arrivals, options.run_date)
    elif options.job == "alerts":
        if not options.warehouse:
            raise CommandError("alerts take their thresholds from a --warehouse")
        job = LuxuryAlerts(spark, home)
        running = job.start(
            arrivals,
            luxury_thresholds(_load_star(spark, options.warehouse).matched(CITY)),
        )
    else:
        job = (UniqueListings if options.job == "unique" else DailyCounts)(spark, home)
        running = job.start(arrivals)
    running.awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    query = get_named_queries()[options.name]
    offered = {
        "output_dir": options.output,
        "run_date": options.run_date,
        "path": options.input,
    }
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    return query(spark, options.data, **taken)


def _build_feeds(options: Namespace) -> feeds.RawFeeds:
    return feeds.RawFeeds(
        options.spain,
        options.uk,
        options.netherlands,
        options.price_index,
        options.uk_sample,
    )


def _read_audit_steps(workspace: Workspace, options: Namespace) -> DataFrame:
    if options.json_logs:
        return audit_reports.flatten_logs(
            audit_reports.read_json_logs(workspace.spark, options.json_logs)
        )
    return workspace.audit.read().withColumnRenamed("run_id", "log_id")


def _build_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    return Workspace(spark, options.output, options.run_date)


def _build_warehouse(
    workspace: Workspace, layout: Layout, options: Namespace
) -> Warehouse:
    return Warehouse(
        workspace.spark,
        workspace.path("warehouse"),
        layout,
        options.database,
        options.partition_by,
    )


def _build_cleaning_rules() -> CleaningRules:
    return CleaningRules(pseudonym_secret=os.environ.get(SECRET_ENV_VAR, ""))


def _load_star(spark: SparkSession, folder: str) -> Star:
    """A warehouse that the jobs have loaded, its CSV export, or the standing one of a data folder."""
    names = list_names(spark, folder)
    if FACT_TABLE in names:
        return Warehouse.open(spark, folder).star()
    if f"{FACT_TABLE}.csv" in names:
        return Star.from_csv(
            spark,
            folder,
            SEGMENTED_LAYOUT if f"{SEGMENT.table}.csv" in names else BASE_LAYOUT,
        )
    return Star.from_data_dir(spark, folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rooftally", description="ETL and market analytics for property listings."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable[[SparkSession, Namespace], DataFrame], *required: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in required:
            sub.add_argument(option, required=True, metavar="PATH")
        sub.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        sub.add_argument(
            "--master", help="Spark master; default: that of spark-submit, or local"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        return sub

    feed_options = "--spain", "--uk", "--netherlands", "--price-index", "--output"
    etl = command(_etl, *feed_options)
    etl.add_argument(
        "--resume",
        action="store_true",
        help="continue an unfinished attempt for this run date",
    )
    for sub in (etl, command(_extract, *feed_options)):
        sub.add_argument(
            "--uk-sample",
            type=int,
            metavar="N",
            help="use a repeatable sample of the register",
        )
    command(_clean, "--listings", "--output")
    for sub in (etl, command(_load, "--star", "--output")):
        sub.add_argument(
            "--database",
            default=DEFAULT_DATABASE,
            help="catalog database of the warehouse",
        )
        sub.add_argument(
            "--partition-by",
            choices=[SEGMENT.key, SOURCE.key, PROPERTY_TYPE.key],
            help="for the facts",
        )

    merge = command(_merge, "--uk", "--output")
    merge.add_argument(
        "--batch",
        type=int,
        required=True,
        metavar="N",
        help="rising number of this batch",
    )

    command(_append, "--listings", "--warehouse", "--output").add_argument(
        "--delivery", required=True, metavar="NAME"
    )
    command(_resegment, "--warehouse", "--output")

    report = command(_report, "--warehouse", "--output")
    report.add_argument(
        "report",
        choices="dashboard selection cities exploration figures olap daily pairs".split(),
    )
    for facet in ("--country", "--city", "--type", "--segment"):
        report.add_argument(facet, nargs="*", metavar="NAME")
    report.add_argument("--price", nargs=2, type=float, metavar=("LOW", "HIGH"))

    command(_sql, "--warehouse").add_argument("statement")
    command(_profile, "--listings", "--output")
    command(_quality, "--output").add_argument("paths", nargs="+")
    for sub in (command(_audit, "--output"), command(_summarize, "--output")):
        sub.add_argument("--json-logs", metavar="PATH")
    command(_export, "--warehouse", "--output")

    stream = command(_stream, "--arrivals", "--output")
    stream.add_argument("job", choices=["register", "unique", "daily", "alerts"])
    stream.add_argument("--warehouse", metavar="PATH")
    stream.add_argument("--files-per-batch", type=int, default=Arrivals.files_per_batch)
    stream.add_argument(
        "--interval", help="keep running, e.g. '1 minute'; default: stop when caught up"
    )

    query = command(_query, "--data")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--output", metavar="PATH")
    query.add_argument(
        "--input",
        metavar="PATH",
        help="for extracting and cleaning: another table, or CSV files",
    )
    return parser
