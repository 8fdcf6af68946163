"""Command-line interface: ``python -m aislewise COMMAND``. The exit status is 0 only if the command succeeded."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pkgutil import resolve_name

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from aislewise import schemas
from aislewise.errors import AislewiseError, InvalidDataError
from aislewise.functions.times import utc_now
from aislewise.ml.reorder_model import TrainingSettings
from aislewise.operators import quality, sales
from aislewise.operators.catalog import Catalog
from aislewise.operators.filters import Selection
from aislewise.operators.requests import USUAL_LIST
from aislewise.session import build_session, materialize
from aislewise.sources.catalog_csv import read_catalog
from aislewise.sources.exports import export_results
from aislewise.sources.folders import Folder
from aislewise.sources.header_jdbc import JdbcHeaderReader
from aislewise.sources.tables import Tables, stream_parquet
from aislewise.sources.topics import KafkaTopic, ParquetTopic, Topic
from aislewise.sources.versions import RETENTION
from aislewise.streaming.alerts import AnomalyAlerts
from aislewise.streaming.dashboard import REFRESH_INTERVAL, LiveDashboard
from aislewise.streaming.file_router import FileRouter
from aislewise.streaming.header_wait import LineHeaderJoiner
from aislewise.streaming.ingest import Ingest
from aislewise.streaming.open_dashboard import AdHocDashboard
from aislewise.streaming.runner import await_all
from aislewise.streaming.serving import LiveDemandForecast, RecommendationServer
from aislewise.streaming.stockouts import StockoutAlerts
from aislewise.streaming.tail import MessageTail
from aislewise.streaming.totals import DailyKpis, ProductStats, Throughput, TopProducts
from aislewise.warehouse import Warehouse

log = logging.getLogger("aislewise")

# Row limit for previewing results of arbitrary size. Reports are always small, so they are shown in full.
PREVIEW_ROWS = 100
_ALL_ROWS = 2**31 - 2

Options = dict[str, dict]
Command = Callable[[Warehouse, Namespace], None]
_COMMAND_REGISTRY: list[tuple[Command, Options]] = []

_KEY_VALUE_ARG = dict(nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
CATALOG_OPTIONS = {
    "--catalog": dict(
        required=True,
        help="folder of products, aisles and departments, as .csv or .parquet",
    )
}
HEADER_OPTIONS = {
    "--headers": dict(
        required=True, help="Parquet path or JDBC URL of the order headers"
    ),
    "--header-table": dict(default="order_headers", help="the table behind a JDBC URL"),
    "--jdbc-option": dict(
        **_KEY_VALUE_ARG, help="a property of the database connection, such as its user"
    ),
}
TOPIC = {
    "--kafka": dict(nargs=2, metavar=("SERVERS", "TOPIC"), help="use a Kafka topic"),
    "--kafka-option": dict(
        **_KEY_VALUE_ARG, help="a further option of the Kafka connection"
    ),
    "--messages": dict(
        help="use a folder of Parquet messages; the default is the warehouse's own topic"
    ),
}
TRIGGER_OPTIONS = {
    "--every": dict(
        default=REFRESH_INTERVAL,
        help="time between micro-batches (default: %(default)s)",
    ),
    "--once": dict(
        dest="every",
        action="store_const",
        const=None,
        help="handle what is waiting, then stop",
    ),
}
RATE_LIMIT_OPTIONS = {
    "--max-messages": dict(type=int, help="most messages per micro-batch")
}
FILTER_OPTIONS = {
    "--department": dict(
        action="append", default=[], help="may be given several times"
    ),
    "--first-date": dict(type=date.fromisoformat),
    "--last-date": dict(type=date.fromisoformat),
}
THRESHOLD_OPTIONS = {
    f"--{name.replace('_', '-')}": dict(type=type(x), default=x)
    for name, x in vars(quality.DEFAULT_THRESHOLDS).items()
}


def command(options: Options | None = None) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMAND_REGISTRY.append((handler, options or {}))
        return handler

    return register


def _job_name_option(default_name: str, unique_per: str) -> Options:
    return {
        "--name": dict(
            default=default_name,
            help=f"the job's folder; each {unique_per} needs its own",
        )
    }


def _require_input_folder(warehouse: Warehouse, path: str) -> Folder:
    return Folder(warehouse.spark, path).require("input")


def _load_catalog(warehouse: Warehouse, args: Namespace) -> Catalog:
    folder = _require_input_folder(warehouse, args.catalog)
    return (
        read_catalog(folder)
        if (folder / "products.csv").exists()
        else Tables(folder.spark, folder.path).catalog()
    )


def _make_header_reader(
    warehouse: Warehouse, args: Namespace
) -> Callable[[], DataFrame]:
    if args.headers.startswith("jdbc:"):
        return JdbcHeaderReader(
            warehouse.spark, args.headers, args.header_table, dict(args.jdbc_option)
        )
    return partial(
        _require_input_folder(warehouse, args.headers).read_rows, schemas.HEADER_SCHEMA
    )


def _topic(warehouse: Warehouse, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(warehouse.spark, *args.kafka, dict(args.kafka_option))
    return (
        ParquetTopic(Folder(warehouse.spark, args.messages))
        if args.messages
        else warehouse.topic
    )


def _selection(args: Namespace) -> Selection:
    return Selection(args.department, args.first_date, args.last_date)


def _output_options(default_num_rows: int = PREVIEW_ROWS) -> Options:
    return {
        "--output": dict(
            help="write every row to this new Parquet folder; a report gets a subfolder per section"
        ),
        "--rows": dict(
            type=int,
            default=default_num_rows,
            help="how many rows to show; it never limits what is written",
        ),
    }


def _show_results(length: int = PREVIEW_ROWS, **results: DataFrame) -> None:
    for title, df in results.items():
        print(title.replace("_", " "))
        df.show(length, truncate=False)


def _output_results(args: Namespace, **results: DataFrame) -> None:
    """Show the results. With ``--output``, write them in full first and read them back for display."""
    if args.output:
        output = Folder(next(iter(results.values())).sparkSession, args.output)
        for title, row_count in export_results(results, output).items():
            folder = output if len(results) == 1 else output / title
            print(f"wrote {row_count} rows to {folder.path}")
            results[title] = folder.read_rows(results[title].schema)
    _show_results(args.rows, **results)


def _output_report(args: Namespace, sections: dict[str, DataFrame]) -> None:
    _output_results(
        args, **{title: df.orderBy(df.columns[0]) for title, df in sections.items()}
    )


@command(
    {
        "facts": dict(help="Parquet path of enriched lines"),
        "--batch": dict(
            default="history", help="a name for them; other rows need another name"
        ),
    }
)
def load_history(warehouse: Warehouse, args: Namespace) -> None:
    """Append existing fact rows to the fact table."""
    is_new = warehouse.load_history(
        _require_input_folder(warehouse, args.facts).read_rows(schemas.FACT_SCHEMA),
        args.batch,
    )
    print(
        f"batch {args.batch}: {'stored' if is_new else 'these rows were stored before'}"
    )


@command(
    {
        "landing": dict(help="folder in which order files land"),
        **TOPIC,
        **TRIGGER_OPTIONS,
    }
)
def route_files(warehouse: Warehouse, args: Namespace) -> None:
    """Publish records from CSV and JSON files in the landing folder to the topic."""
    router = FileRouter(warehouse.folder / "landing_router", _topic(warehouse, args))
    await_all(router.watch(_require_input_folder(warehouse, args.landing), args.every))


@command(
    _job_name_option("ingest", "topic")
    | CATALOG_OPTIONS
    | HEADER_OPTIONS
    | TOPIC
    | TRIGGER_OPTIONS
    | RATE_LIMIT_OPTIONS
)
def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Enrich messages from the topic and append them to the fact table."""
    catalog = _load_catalog(warehouse, args)
    read_headers = _make_header_reader(warehouse, args)
    job = Ingest(warehouse.folder / args.name, warehouse.facts, catalog, read_headers)
    await_all(job.start(_topic(warehouse, args), args.every, args.max_messages))


@command(
    {
        "lines": dict(help="Parquet path of typed lines"),
        "batch": dict(help="a name for them"),
    }
    | CATALOG_OPTIONS
    | HEADER_OPTIONS
)
def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill order lines missed by ingestion and refresh the affected customer profiles."""
    lines = _require_input_folder(warehouse, args.lines).read_rows(schemas.LINE_SCHEMA)
    new_facts = warehouse.backfill(
        lines,
        _make_header_reader(warehouse, args)(),
        _load_catalog(warehouse, args),
        args.batch,
    )
    if warehouse.marts.holds("customer_profiles"):
        warehouse.marts.refresh_profiles(warehouse.facts.read(), new_facts)


@command(
    {
        "lines": dict(help="Parquet path where lines arrive"),
        "headers": dict(help="and headers"),
        **TRIGGER_OPTIONS,
    }
)
def wait_for_headers(warehouse: Warehouse, args: Namespace) -> None:
    """Join streaming order lines to their headers, buffering each line for up to an hour."""
    lines = stream_parquet(
        _require_input_folder(warehouse, args.lines), schemas.LINE_SCHEMA
    )
    headers = stream_parquet(
        _require_input_folder(warehouse, args.headers), schemas.HEADER_SCHEMA
    )
    await_all(
        LineHeaderJoiner(warehouse.folder / "header_wait").start(
            lines, headers, args.every
        )
    )


@command({"name": {}, "default": {}})
def add_column(warehouse: Warehouse, args: Namespace) -> None:
    """Add a string column to the fact table; ingest populates it from the message field of the same name."""
    warehouse.facts.add_column(args.name, schemas.TEXT, args.default)


@command(CATALOG_OPTIONS | _output_options())
def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill product attributes on stored lines whose product has since been added to the catalog."""
    dimension = materialize(_load_catalog(warehouse, args).dimension())
    _output_results(
        args, unknown_products=warehouse.facts.repair_unknown_products(dimension)
    )


@command()
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the fact table's small batches and list the superseded folders that are safe to delete."""
    print(f"merged {warehouse.facts.compact()} batches")
    for path in warehouse.facts.remove_replaced():
        print(f"safe to delete: {path}")


@command(FILTER_OPTIONS | _output_options(_ALL_ROWS))
def dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Show every panel of the sales dashboard."""
    _output_report(args, vars(warehouse.dashboard(_selection(args))))


@command(THRESHOLD_OPTIONS | _output_options(_ALL_ROWS))
def check_quality(warehouse: Warehouse, args: Namespace) -> None:
    """Show every section of the data-quality report, as of now."""
    thresholds = quality.Thresholds(
        **{name: getattr(args, name) for name in vars(quality.DEFAULT_THRESHOLDS)}
    )
    _output_report(
        args, vars(quality.report(warehouse.facts.read(), utc_now(), thresholds))
    )


@command({"statement": {}, "--parameter": _KEY_VALUE_ARG} | _output_options())
def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement against order_facts."""
    _output_results(
        args,
        result=sales.run_sql(
            warehouse.facts.read(), args.statement, dict(args.parameter)
        ),
    )


@command()
def refresh_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute and upsert the four marts."""
    _show_results(
        marts=warehouse.marts.summary(warehouse.marts.refresh(warehouse.facts.read()))
    )


@command()
def inspect_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the marts' row counts with those recorded at the last refresh."""
    _show_results(marts=warehouse.marts.row_counts())


@command(
    {
        "--customers": dict(
            type=int, help="train on a sample of this many customers instead of all"
        )
    }
)
def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train the reorder model on the marts and save it."""
    training_result = warehouse.train_reorder_model(
        TrainingSettings(customers=args.customers)
    )
    _show_results(
        metrics=training_result.report,
        top_features=training_result.model.top_features(warehouse.spark),
    )


@command(
    {
        "--length": dict(
            type=int, default=USUAL_LIST, help="products per customer, 5 to 20"
        ),
        "--customer": dict(type=int, help="only show the list of this customer"),
    }
    | _output_options()
)
def recommend(warehouse: Warehouse, args: Namespace) -> None:
    """Generate and store recommendations for every customer using the saved model."""
    if args.customer is None:
        _output_results(args, recommendations=warehouse.recommend(args.length))
    else:
        _output_results(
            args,
            recommendations=warehouse.recommend_for(args.customer, args.length).orderBy(
                "rec_rank"
            ),
        )


@command(
    {"requests": dict(help="Parquet path where requests arrive"), **TRIGGER_OPTIONS}
)
def answer_requests(warehouse: Warehouse, args: Namespace) -> None:
    """Serve recommendation requests as they arrive."""
    server = RecommendationServer(
        warehouse.folder / "requests", warehouse.reorder_model(), warehouse.marts
    )
    await_all(
        server.start(
            stream_parquet(
                _require_input_folder(warehouse, args.requests), schemas.REQUEST_SCHEMA
            ),
            args.every,
        )
    )


@command(_output_options(_ALL_ROWS))
def forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save the demand model, and store its forecasts."""
    _output_results(
        args,
        next_day=warehouse.forecast_demand(warehouse.facts.read()).filter(
            "actual_lines IS NULL"
        ),
    )


_VIEWS = {
    "alerts": lambda folder, warehouse: AnomalyAlerts(folder),
    "daily_kpis": lambda folder, warehouse: DailyKpis(folder),
    "demand_outlook": lambda folder, warehouse: LiveDemandForecast(
        folder, warehouse.demand_model()
    ),
    "open_dashboard": lambda folder, warehouse: AdHocDashboard(folder),
    "product_stats": lambda folder, warehouse: ProductStats(folder, warehouse.marts),
    "throughput": lambda folder, warehouse: Throughput(folder),
    "top_products": lambda folder, warehouse: TopProducts(folder),
}


@command({"view": dict(choices=list(_VIEWS)), **TRIGGER_OPTIONS})
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a streaming view of the fact table in the warehouse folder named after the view."""
    folder = warehouse.folder / args.view
    await_all(
        _VIEWS[args.view](folder, warehouse).start(
            warehouse.facts.stream(folder), args.every
        )
    )


@command(_job_name_option("dashboard", "selection") | FILTER_OPTIONS | TRIGGER_OPTIONS)
def watch_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Continuously refresh the sales dashboard for one fixed filter selection."""
    folder = warehouse.folder / args.name
    await_all(
        *LiveDashboard(folder, _selection(args)).start(
            warehouse.facts.stream(folder), args.every
        )
    )


@command(
    {
        "name": {},
        "--drop": dict(action="store_true", help="stop answering this selection"),
    }
    | FILTER_OPTIONS
)
def choose(warehouse: Warehouse, args: Namespace) -> None:
    """Add or update a filter selection for "watch open_dashboard", effective from its next refresh."""
    view = AdHocDashboard(warehouse.folder / "open_dashboard")
    other_selections = {
        name: selection
        for name, selection in view.selections().items()
        if name != args.name
    }
    view.choose(
        other_selections
        if args.drop
        else other_selections | {args.name: _selection(args)}
    )


@command({"name": {}} | _output_options(_ALL_ROWS))
def show_choice(warehouse: Warehouse, args: Namespace) -> None:
    """Show the panels that "watch open_dashboard" last published for a filter selection."""
    _output_report(
        args,
        vars(AdHocDashboard(warehouse.folder / "open_dashboard").panels(args.name)),
    )


@command(
    {
        "levels": dict(help="Parquet path where counts arrive"),
        "deliveries": dict(help="and these"),
    }
    | TRIGGER_OPTIONS
)
def watch_stock(warehouse: Warehouse, args: Namespace) -> None:
    """Raise an alert when a product goes out of stock, and close it when the product is restocked."""
    folder = warehouse.folder / "stockouts"
    stock_levels = stream_parquet(
        _require_input_folder(warehouse, args.levels), schemas.STOCK_LEVEL_SCHEMA
    )
    deliveries = stream_parquet(
        _require_input_folder(warehouse, args.deliveries), schemas.DELIVERY_SCHEMA
    )
    await_all(
        StockoutAlerts(folder).start(
            warehouse.facts.stream(folder), stock_levels, deliveries, args.every
        )
    )


@command(
    {"--from-latest": dict(action="store_true"), "--clear": dict(action="store_true")}
    | TOPIC
    | TRIGGER_OPTIONS
    | RATE_LIMIT_OPTIONS
)
def tail(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a buffer of the topic's latest messages."""
    view = MessageTail(warehouse.folder / "tail")
    if args.clear:
        view.clear()
    await_all(
        view.start(
            _topic(warehouse, args), args.every, args.max_messages, args.from_latest
        )
    )
    _show_results(newest_messages=view.read().filter("shown"))


def _plan(name: str) -> Callable[..., DataFrame]:
    try:
        return resolve_name(f"aislewise.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"aislewise.plans has no job {name}"
        ) from error


@command(
    {
        "job": dict(type=_plan, help="such as workflows.files_to_recommendations"),
        "data_dir": {},
    }
    | {
        f"--{name}": dict(type=datetime.fromisoformat, help="a time in UTC")
        for name in ("now", "as-of")
    }
    | FILTER_OPTIONS
    | RATE_LIMIT_OPTIONS
    | _output_options()
)
def run(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined job on a folder of input tables."""
    signature = inspect.signature(args.job)
    job_kwargs = {
        name: getattr(args, name)
        for name in ("now", "as_of", "max_messages")
        if getattr(args, name) is not None
    }
    if args.department or args.first_date or args.last_date:
        job_kwargs["selection"] = _selection(args)
    if "out" in signature.parameters:
        job_kwargs["out"] = warehouse.folder.path
    try:
        bound_args = signature.bind(warehouse.spark, args.data_dir, **job_kwargs)
    except TypeError as error:
        raise InvalidDataError(f"{args.job.__name__}: {error}") from error
    _output_results(args, result=args.job(*bound_args.args, **bound_args.kwargs))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Order analytics for an online grocer."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder that holds everything the commands store",
    )
    parser.add_argument(
        "--retention-hours",
        type=float,
        default=RETENTION / timedelta(hours=1),
        help="how long replaced files stay for readers still at work on them (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMAND_REGISTRY:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name, settings in options.items():
            subparser.add_argument(name, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        folder = Folder(spark or build_session(), args.warehouse)
        args.run(Warehouse(folder, timedelta(hours=args.retention_hours)), args)
    except (AislewiseError, PySparkException, Py4JJavaError) as error:
        log.error("%s", error)
        return 1
    return 0
