"""Command-line interface. Run ``python -m moatlog <command>``, or pass ``moatlog/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from moatlog.config import SiteConfig
from moatlog.jobs.backfill import backfill
from moatlog.jobs.compaction import compact
from moatlog.jobs.load_report import LoadReport
from moatlog.jobs.retention import expire_logs
from moatlog.jobs.rollup_tiers import RANKED_PANELS
from moatlog.jobs.session_sets import Period
from moatlog.jobs.store_summaries import SUMMARIES, StoreCharts, StoreSessions
from moatlog.operators.documents import to_json
from moatlog.operators.filters import filter_terms
from moatlog.plans.registry import discover_plans
from moatlog.search.address_index import AddressIndex
from moatlog.search.criteria import Search
from moatlog.search.store_search import INDEXES, search_store
from moatlog.session import build_session
from moatlog.sources.log_store import LogStore
from moatlog.streaming.ingest import stream_ingest


def _list(_: argparse.Namespace) -> None:
    for name, plan in discover_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    plan = discover_plans().get(options.plan)
    if plan is None:
        raise ValueError(f"no plan is called {options.plan!r}; see the command 'list'")
    if options.state and "output_dir" not in inspect.signature(plan).parameters:
        raise ValueError(f"{options.plan} keeps no state")
    result = plan(
        build_session(),
        options.data_dir,
        **({"output_dir": options.state} if options.state else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _ingest(options: argparse.Namespace) -> None:
    site = SiteConfig.load(options.site)
    site.follow(site.ingest_job(build_session()).run())


def _stream(options: argparse.Namespace) -> None:
    site = SiteConfig.load(options.site)
    if site.checkpoint is None:
        raise ValueError(f"{options.site} names no checkpoint")
    ingest_job = site.ingest_job(build_session())
    query = stream_ingest(
        ingest_job,
        site.checkpoint,
        site.bulk_folder,
        options.interval,
        after_batch=site.follow,
    )
    query.awaitTermination()


def _maintain(options: argparse.Namespace) -> None:
    site = SiteConfig.load(options.site)
    store = LogStore(build_session(), site.store)
    site.update_summaries(store)
    expire_logs(store, site.retention, options.as_of)
    closed_parts = [
        part for part in store.parts() if part["event_date"] < options.as_of.isoformat()
    ]
    if "address" in site.indexes:
        AddressIndex(store).arrange(closed_parts)
    else:
        compact(store, closed_parts, store.ORDER)
    site.update_indexes(store)
    report = LoadReport(store)
    report.compact()
    summary_tables = (
        table for name in site.summaries for table in SUMMARIES[name](store).tables
    )
    for table in (
        store,
        report,
        *(INDEXES[name](store) for name in site.indexes),
        *summary_tables,
    ):
        for folder in table.leftovers():
            print(folder)


def _backfill(options: argparse.Namespace) -> None:
    site = SiteConfig.load(options.site)
    spark = build_session()
    store = LogStore(spark, site.store)
    backfill(
        store,
        options.first,
        options.last,
        site.lookup_tables(spark),
        site.ingest,
        options.dataset or ["*"],
    )
    site.follow(store)


def _loads(options: argparse.Namespace) -> None:
    totals = LoadReport(
        LogStore(build_session(), SiteConfig.load(options.site).store)
    ).totals(options.by)
    _print_json_rows(totals.orderBy("tagged", ascending=False), options.rows)


def _chart(options: argparse.Namespace) -> None:
    charts = StoreCharts(LogStore(build_session(), SiteConfig.load(options.site).store))
    items = charts.panels(
        {"chosen": (options.start, options.end)}, options.rows
    ).filter(col("panel") == options.panel)
    primary_sort = asc("item") if options.panel == "timeline" else desc("sessions")
    _print_json_rows(
        items.drop("period", "panel").orderBy(
            primary_sort, "direction", "item", "action", "utmaction"
        ),
        options.rows,
    )


def _sessions(options: argparse.Namespace) -> None:
    period = Period(options.start, options.end, options.each)
    counts = StoreSessions(
        LogStore(build_session(), SiteConfig.load(options.site).store)
    ).count({"chosen": period})
    _print_json_rows(
        counts.drop("period").orderBy(
            "period_start", "dataset", "devname", "direction"
        ),
        options.rows,
    )


def _search(options: argparse.Namespace) -> None:
    search = Search(
        terms=options.text,
        excluded_terms=options.without,
        sources=options.source,
        destinations=options.destination,
        addresses=options.address,
        datasets=options.dataset or ["*"],
        start=options.start,
        end=options.end,
    )
    store = LogStore(build_session(), SiteConfig.load(options.site).store)
    result = search_store(store, {"search": search})
    events = filter_terms(
        result.events, must=_terms(options.match), must_not=_terms(options.exclude)
    )
    sorted_events = events.drop("search_name", *store.FILING_COLUMNS).orderBy(
        "event_time", ascending=False
    )
    _print_json_rows(sorted_events, options.rows)
    print(result.effort["search"], file=sys.stderr)


def _print_json_rows(sorted_df: DataFrame, rows: int) -> None:
    for (document,) in (
        sorted_df.limit(rows).selectExpr(to_json("struct(*)")).take(rows)
    ):
        print(document)


def _terms(assignments: Sequence[str]) -> dict[str, list[str]]:
    terms: dict[str, list[str]] = {}
    for assignment in assignments:
        name, separator, value = assignment.partition("=")
        if not separator:
            raise ValueError(f"expected FIELD=VALUE, got {assignment!r}")
        terms.setdefault(name, []).append(value)
    return terms


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moatlog", description="Firewall log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, requires_site: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        if requires_site:
            subparser.add_argument("site", help="the site's TOML file")
        return subparser

    add_command("list", _list, "list the ready-made plans", requires_site=False)
    run_parser = add_command(
        "run", _run, "run one plan over a data folder", requires_site=False
    )
    run_parser.add_argument("plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--state", help="the folder for the plan's tables, checkpoint or model"
    )
    run_parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    add_command("ingest", _ingest, "load newly landed files into the log store")
    stream_parser = add_command("stream", _stream, "ingest as a stream")
    stream_parser.add_argument(
        "--interval", help="such as '5 seconds'; without it, catch up and stop"
    )
    maintain_parser = add_command(
        "maintain",
        _maintain,
        "expire and compact the store, and print the folders it no longer needs",
    )
    maintain_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "process stored dates anew with the site's present settings and lookups",
    )
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--dataset", action="append", help="a dataset pattern such as 'fgt.*'"
    )
    loads_parser = add_command(
        "loads",
        _loads,
        "print the loaded lines and their parse failures as JSON, the worst first",
    )
    loads_parser.add_argument(
        "--by", choices=("file", "product", "listener", "peer"), default="file"
    )
    loads_parser.add_argument("--rows", type=int, default=20)

    chart_parser = add_command(
        "chart", _chart, "print a traffic panel for any period as JSON"
    )
    chart_parser.add_argument(
        "--panel", choices=("actions", "timeline", *RANKED_PANELS), default="actions"
    )
    sessions_parser = add_command(
        "sessions",
        _sessions,
        "print the exact number of sessions in some whole hours as JSON",
    )
    sessions_parser.add_argument("--each", choices=("hour", "day", "week", "month"))
    for report_parser in (chart_parser, sessions_parser):
        report_parser.add_argument(
            "start", type=datetime.fromisoformat, help="UTC unless it names a zone"
        )
        report_parser.add_argument("end", type=datetime.fromisoformat, help="excluded")
        report_parser.add_argument("--rows", type=int, default=100)

    search_parser = add_command(
        "search", _search, "print the newest matching events as JSON"
    )
    search_parser.add_argument(
        "--dataset", action="append", help="a dataset pattern such as 'fgt.*'"
    )
    search_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="UTC unless it names a zone"
    )
    search_parser.add_argument("--end", type=datetime.fromisoformat)
    search_parser.add_argument(
        "--match", action="append", default=[], metavar="FIELD=VALUE"
    )
    search_parser.add_argument(
        "--exclude", action="append", default=[], metavar="FIELD=VALUE"
    )
    search_parser.add_argument(
        "--text", action="append", default=[], help="text that the payload contains"
    )
    search_parser.add_argument(
        "--without", action="append", default=[], help="text that it doesn't contain"
    )
    for side in ("source", "destination", "address"):
        search_parser.add_argument(
            f"--{side}",
            action="append",
            default=[],
            help="an address, a block or FIRST-LAST",
        )
    search_parser.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    try:
        options.handler(options)
    except (ValueError, OSError) as error:
        print(f"moatlog: {error}", file=sys.stderr)
        return 2
    return 0
