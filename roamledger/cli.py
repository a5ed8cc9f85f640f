"""Command-line interface with one subcommand per job. Each job's report is printed, or saved with --output."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from roamledger.models.settings import DEFAULT_FORECAST, ForecastSettings
from roamledger.operators import reports
from roamledger.plans import (
    costs,
    forecasts,
    ingest,
    prices,
    purchases,
    reconciliation,
    sheets,
    snapshots,
)
from roamledger.queries.catalog import QUERIES
from roamledger.rules import DEFAULT_RULES, BillingRules
from roamledger.session import build_session
from roamledger.sources.catalog import CatalogIdentifier, Target
from roamledger.sources.tables import CatalogTables, ParquetTables, SourceTables
from roamledger.streaming import usage as streams
from roamledger.streaming.jobs import Sink

JobFunction = Callable[[SourceTables, Namespace], DataFrame]

CATALOG_PREFIX = "catalog:"


def run_ingest(tables: SourceTables, args: Namespace) -> DataFrame:
    """Ingest usage files into the usage table and quarantine rejected records."""
    return ingest.ingest_usage_files(
        tables,
        args.deliveries,
        args.usage,
        args.quarantine,
        single_line=args.single_line,
    )


def run_snapshot(tables: SourceTables, args: Namespace) -> DataFrame:
    """Write the utilization snapshot for the run date."""
    return snapshots.store_snapshot(
        tables,
        args.run_date,
        args.snapshots,
        _build_billing_rules(args),
        on_time_only=args.on_time_only,
    )


def run_backfill(tables: SourceTables, args: Namespace) -> DataFrame:
    """Backfill snapshots for a range of run dates."""
    snapshots_df = snapshots.backfill_snapshots(
        tables,
        args.first_run_date,
        args.run_date,
        args.snapshots,
        _build_billing_rules(args),
    )
    return reports.daily_country_totals(snapshots_df)


def run_restate(tables: SourceTables, args: Namespace) -> DataFrame:
    """Apply late-arriving usage records to an existing snapshot."""
    return snapshots.restate_snapshot(
        tables, args.run_date, args.snapshots, _build_billing_rules(args)
    )


def run_cost(tables: SourceTables, args: Namespace) -> DataFrame:
    """Compute month-to-date costs without persisting them."""
    return costs.month_to_date_cost(
        tables, args.run_date, args.snapshots, _build_billing_rules(args)
    )


def run_close(tables: SourceTables, args: Namespace) -> DataFrame:
    """Write the snapshot and costs for the run date, resuming any incomplete run."""
    close_result = costs.close_day(
        tables, args.run_date, args.snapshots, args.costs, _build_billing_rules(args)
    )
    return reports.unit_economics(*close_result)


def run_ledger(tables: SourceTables, args: Namespace) -> DataFrame:
    """Rebuild snapshots and costs for a range of run dates and report cost movements."""
    run_dates = args.first_run_date, args.run_date
    costs_df = costs.close_days(
        tables, *run_dates, args.snapshots, args.costs, _build_billing_rules(args)
    )
    return reports.cost_movements(costs_df, *run_dates)


def run_reconcile(tables: SourceTables, args: Namespace) -> DataFrame:
    """Reconcile usage records against their cards' billing assignments and write the exceptions."""
    return reconciliation.reconcile_usage(tables, args.warehouse)


def run_import_sheets(tables: SourceTables, args: Namespace) -> DataFrame:
    """Import each vendor price sheet into its own table and union them into the price_sheets table."""
    line_ending = "\r\n" if args.crlf else "\n"
    imported_sheets = sheets.import_price_sheets(
        tables.spark, dict(args.files), args.warehouse, line_ending=line_ending
    )
    sheets.store_stacked_sheets(tables.spark, args.warehouse)
    return sheets.profile_sheets(imported_sheets)


def run_prices(tables: SourceTables, args: Namespace) -> DataFrame:
    """Merge all vendor price sheets into warehouse tables and produce the selected report."""
    price_tables = prices.PriceTables(
        tables,
        args.warehouse,
        prices.MatchSettings(args.named_cutoff, args.band_cutoff),
    )
    comparison_df = price_tables.comparison
    match args.report:
        case "matches":
            return prices.review_matches(price_tables)
        case "omissions":
            return prices.list_omissions(price_tables)
    return comparison_df


def run_forecast(tables: SourceTables, args: Namespace) -> DataFrame:
    """Forecast daily usage and peak demand for each country."""
    return forecasts.forecast_demand(tables, _build_forecast_settings(args))


def run_decide(tables: SourceTables, args: Namespace) -> DataFrame:
    """Price and evaluate each purchase plan."""
    if not (args.on_forecast or args.stored_forecast):
        return purchases.decide_purchases(tables)
    forecast_df = (
        tables.spark.read.parquet(args.stored_forecast)
        if args.stored_forecast
        else None
    )
    settings = _build_forecast_settings(args)
    return purchases.decide_on_forecast(
        tables, settings, forecast=forecast_df, demand_floor=args.demand_floor
    )


def run_cheapest(tables: SourceTables, _: Namespace) -> DataFrame:
    """Find the cheapest mix of local cards for each purchase plan."""
    return purchases.plan_cheapest_purchases(tables)


def run_stream(tables: SourceTables, args: Namespace) -> DataFrame:
    """Incrementally update a result table from the stream of usage records."""
    usage_stream = tables.stream("usage_records", args.files_per_batch)
    sink = Sink(args.result, args.state, args.interval)
    match args.kind:
        case "month-to-date":
            job = streams.month_to_date_usage(
                usage_stream, tables, sink, _build_billing_rules(args)
            )
        case "hourly":
            job = streams.hourly_country_usage(usage_stream, tables, sink)
        case "cap-alerts":
            job = streams.card_cap_alerts(usage_stream, sink)
        case _:
            job = streams.product_utilization(
                usage_stream, tables, args.run_date, sink, _build_billing_rules(args)
            )
    return job.final_rows()


def run_query(tables: SourceTables, args: Namespace) -> DataFrame:
    """Run a predefined query against a source directory."""
    if args.catalog or args.table:
        raise SystemExit("query reads all its tables from --source")
    query = QUERIES[args.name]
    query_kwargs = (
        {"run_date": args.run_date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    return query(tables.spark, args.source, **query_kwargs)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roamledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: JobFunction, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for add_options in (_add_table_options, *option_groups):
            add_options(options)
        return options

    options = add_command("ingest", run_ingest)
    options.add_argument("deliveries", nargs="+", help="CSV files or folders")
    options.add_argument("--usage", required=True, help="path of the usage table")
    options.add_argument(
        "--quarantine", required=True, help="path of the table of rejected records"
    )
    options.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, so files can be split",
    )

    snapshot_option_groups = (
        _add_run_date_option,
        _add_billing_options,
        _add_snapshot_option,
    )
    options = add_command("snapshot", run_snapshot, *snapshot_option_groups)
    options.add_argument(
        "--on-time-only",
        action="store_true",
        help="skip records received from the run date on",
    )
    add_command(
        "backfill", run_backfill, *snapshot_option_groups, _add_date_range_options
    )
    add_command("restate", run_restate, *snapshot_option_groups)
    add_command("cost", run_cost, *snapshot_option_groups)
    add_command("close", run_close, *snapshot_option_groups, _add_cost_option)
    add_command(
        "ledger",
        run_ledger,
        *snapshot_option_groups,
        _add_cost_option,
        _add_date_range_options,
    )
    add_command("reconcile", run_reconcile, _add_warehouse_option)

    options = add_command("import-sheets", run_import_sheets)
    options.add_argument(
        "--warehouse", required=True, help="folder of the imported sheets"
    )
    options.add_argument(
        "files", nargs="+", type=_parse_key_value, metavar="SHEET=PATH"
    )
    options.add_argument(
        "--crlf",
        action="store_true",
        help="rows end in CR LF, as spreadsheets write them",
    )
    options = add_command("prices", run_prices, _add_warehouse_option)
    options.add_argument(
        "--report", choices=["comparison", "matches", "omissions"], default="comparison"
    )
    options.add_argument(
        "--named-cutoff", type=float, default=prices.DEFAULT_MATCHING.named_cutoff
    )
    options.add_argument(
        "--band-cutoff", type=float, default=prices.DEFAULT_MATCHING.band_cutoff
    )

    add_command("forecast", run_forecast, _add_forecast_options)
    options = add_command("decide", run_decide, _add_forecast_options)
    options.add_argument(
        "--on-forecast",
        action="store_true",
        help="use the forecast, not the buyers' figures",
    )
    options.add_argument(
        "--stored-forecast", metavar="PATH", help="use this output of the forecast job"
    )
    options.add_argument(
        "--demand-floor",
        type=float,
        help="the least that a day's forecast counts as, such as 0",
    )
    add_command("cheapest", run_cheapest)

    options = add_command(
        "stream", run_stream, _add_run_date_option, _add_billing_options
    )
    options.add_argument(
        "kind", choices=["month-to-date", "hourly", "cap-alerts", "utilization"]
    )
    options.add_argument("--result", required=True, help="path of the result table")
    options.add_argument(
        "--state", required=True, help="folder for the stream's progress"
    )
    options.add_argument(
        "--interval",
        help='keep running with a batch every so often, as in "10 minutes"',
    )
    options.add_argument("--files-per-batch", type=int)

    options = add_command("query", run_query, _add_run_date_option)
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    tables_cls = CatalogTables if args.catalog else ParquetTables
    report_df = args.job(
        tables_cls(build_session(), args.catalog or args.source, dict(args.table)), args
    )
    if args.output:
        report_df.write.parquet(args.output)
    elif args.output_table:
        report_df.write.saveAsTable(args.output_table, mode="overwrite")
    else:
        report_df.show(truncate=40)


def _add_table_options(options: ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source",
        default=".",
        help="folder that holds each source table as NAME.parquet",
    )
    source_group.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="catalog namespace that holds the source tables",
    )
    options.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a source table that lies elsewhere",
    )
    output_group = options.add_mutually_exclusive_group()
    output_group.add_argument("--output", help="new Parquet path for the job's report")
    output_group.add_argument(
        "--output-table", help="catalog table to overwrite with the job's report"
    )


def _add_run_date_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_snapshot_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--snapshots",
        type=_parse_target,
        required=True,
        help="snapshot table: PATH or catalog:NAME",
    )


def _add_cost_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--costs",
        type=_parse_target,
        required=True,
        help="cost table: PATH or catalog:NAME",
    )


def _add_date_range_options(options: ArgumentParser) -> None:
    options.add_argument("--first-run-date", type=date.fromisoformat, required=True)


def _add_warehouse_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse",
        type=_parse_target,
        required=True,
        help="for the tables: FOLDER or catalog:NAMESPACE",
    )


def _add_billing_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--excluded-products", nargs="*", default=DEFAULT_RULES.excluded_products
    )
    options.add_argument(
        "--excluded-suppliers",
        nargs="*",
        type=int,
        default=DEFAULT_RULES.excluded_suppliers,
    )


def _add_forecast_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--holdout", type=int, default=DEFAULT_FORECAST.holdout, help="rows held out"
    )
    options.add_argument(
        "--horizon", type=int, default=DEFAULT_FORECAST.horizon, help="days to forecast"
    )
    options.add_argument(
        "--min-rows",
        type=int,
        default=DEFAULT_FORECAST.min_rows,
        help="shortest series",
    )
    options.add_argument("--trees", nargs="+", type=int, help="forest sizes to try")
    options.add_argument(
        "--depths", nargs="+", type=int, help="tree depths to try; 0 is unlimited"
    )
    options.add_argument(
        "--features",
        nargs="*",
        default=DEFAULT_FORECAST.features,
        help="numeric columns; without names, all of them",
    )


def _parse_target(text: str) -> Target:
    return (
        CatalogIdentifier(text.removeprefix(CATALOG_PREFIX))
        if text.startswith(CATALOG_PREFIX)
        else text
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_billing_rules(args: Namespace) -> BillingRules:
    return BillingRules(tuple(args.excluded_products), tuple(args.excluded_suppliers))


def _build_forecast_settings(args: Namespace) -> ForecastSettings:
    grids = {
        model: grid._replace(
            trees=tuple(args.trees or grid.trees),
            depths=tuple(args.depths or grid.depths),
        )
        for model, grid in DEFAULT_FORECAST.grids.items()
    }
    overrides = {
        "holdout": args.holdout,
        "horizon": args.horizon,
        "min_rows": args.min_rows,
    }
    return replace(
        DEFAULT_FORECAST,
        grids=grids,
        features=tuple(args.features) or None,
        **overrides,
    )
