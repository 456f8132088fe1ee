"""Load, profile, train, explain and quote used-car prices with Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricegrove.jobs.error_analysis import analyze_errors
from pricegrove.jobs.export import predict_from_saved_model, train_and_export
from pricegrove.jobs.ingest import ListingStore
from pricegrove.jobs.pair_counts import PairCountStore
from pricegrove.jobs.quoting import run_quoting
from pricegrove.jobs.release import run_release
from pricegrove.jobs.requoting import QuoteStore, price_requests_in_period
from pricegrove.jobs.training import run_boosted_training, run_forest_training
from pricegrove.jobs.training_set import build_training_set, profile_listings
from pricegrove.learning import tuning
from pricegrove.learning.boosting import BoostingParams
from pricegrove.learning.forest import ForestParams
from pricegrove.learning.refit import refit_leaves
from pricegrove.operators.requests import build_market_profile, compute_typical_ranges
from pricegrove.operators.splitting import TRAIN, filter_splits
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.plans import (
    explaining,
    loading,
    preparation,
    profiles,
    quoting,
    scoring,
    training,
)
from pricegrove.session import build_session, get_shared_folder
from pricegrove.sources import tables
from pricegrove.sources.files import write_table
from pricegrove.sources.model_store import (
    ModelLoadError,
    load_model,
    save_model,
    promote_model,
)
from pricegrove.streaming.ingest import start_ingest
from pricegrove.streaming.monitors import create_error_monitor, create_request_monitor
from pricegrove.streaming.quotes import QuoteStream

Args = argparse.Namespace

_CLI_OPTIONS = {
    "listings": {
        "help": "raw listings: a Parquet table, or CSV files with --format csv"
    },
    "lines": {
        "help": "CSV deliveries: a Parquet table of lines, or the files with --format csv"
    },
    "ads": {"help": "numeric ads: a Parquet table, or CSV files with --format csv"},
    "requests": {"help": "Parquet files of price requests"},
    "tables": {"help": "the folder that holds all input tables"},
    "model": {"help": "the folder of the saved model"},
    "service": {"help": "the folder from which the served model is loaded"},
    "store": {"help": "the folder of a stored table, which is created or added to"},
    "output": {"help": "where to write; nothing that is there is replaced"},
    "format": {"choices": tables.FORMATS, "default": "parquet"},
    "model-name": {"default": "current", "help": "which model of the folder to use"},
    "strict": {
        "action": "store_true",
        "help": "stop if the requests lack a feature of the model",
    },
    "since": {"type": date.fromisoformat, "help": "the first day of requests"},
    "before": {"type": date.fromisoformat, "help": "the day after the last one"},
    "interval": {
        "help": "run on with a batch every so often, such as '30 seconds', instead of ending"
    },
}


def ingest(spark: SparkSession, args: Args) -> None:
    """Load CSV deliveries into the typed listing table."""
    store = ListingStore(spark, args.store)
    store.load(tables.read_csv_lines(spark, args.lines, args.format))
    store.report().show()


def merge_counts(spark: SparkSession, args: Args) -> None:
    """Merge CSV deliveries into the stored brand/model counts."""
    store = PairCountStore(spark, args.store)
    if args.listings:
        store.initialize(tables.read_listings(spark, args.listings))
    store.merge(tables.read_csv_lines(spark, args.lines, args.format))
    store.counts().where("newly_trainable").show()


def profile(spark: SparkSession, args: Args) -> None:
    """Report the listings' shape, gaps, categories, distributions and rare pairs."""
    for report in profile_listings(_read_listings(spark, args), args.output).values():
        report.show()


def training_set(spark: SparkSession, args: Args) -> None:
    """Clean and split the listings into the stored training set."""
    build_training_set(_read_listings(spark, args), args.output)


def train_boosted(spark: SparkSession, args: Args) -> None:
    """Tune, evaluate, explain and export boosted trees."""
    candidates = tuning.grid(
        BoostingParams, **{axis: getattr(args, axis) for axis in tuning.BOOSTED_AXES}
    )
    run_boosted_training(
        _read_listings(spark, args), args.output, candidates, args.folds
    ).show()


def train_forest(spark: SparkSession, args: Args) -> None:
    """Tune, evaluate and export a random forest."""
    candidates = tuning.grid(
        ForestParams, **{axis: getattr(args, axis) for axis in tuning.FOREST_AXES}
    )
    run_forest_training(
        tables.read_ads(spark, args.ads, args.format),
        args.output,
        candidates,
        args.folds,
    ).show()


def export(spark: SparkSession, args: Args) -> None:
    """Fit boosted trees with fixed settings and save them."""
    params = BoostingParams(args.trees, args.depth, args.learning_rate)
    result = train_and_export(_read_listings(spark, args), args.output, params)
    print(
        f"Kept {result.kept_count} listings. Held-out error relative to the train mean's: {result.error_ratio}"
    )


def refit(spark: SparkSession, args: Args) -> None:
    """Boost a saved model's leaf values anew on today's listings."""
    model = load_model(spark, args.model, args.model_name)
    save_model(
        refit_leaves(
            filter_splits(
                build_listing_training_set(_read_listings(spark, args)), TRAIN
            ),
            model,
        ).model,
        args.output,
    )


def serve(spark: SparkSession, args: Args) -> None:
    """Put a saved model into service. Any command takes the service's folder as its --model."""
    promote_model(load_model(spark, args.model, args.model_name), args.service)


def release(spark: SparkSession, args: Args) -> None:
    """Retrain with the ingested ads, and replace the served model if the new one validates better."""
    run_release(
        _read_listings(spark, args),
        ListingStore(spark, args.store).listings(),
        args.service,
        args.output,
    ).show()


def errors(spark: SparkSession, args: Args) -> None:
    """Analyse a saved model's errors on the training set."""
    model = load_model(spark, args.model, args.model_name)
    analyze_errors(
        build_listing_training_set(_read_listings(spark, args)), model, args.output
    )["extreme_rates"].show()


def price(spark: SparkSession, args: Args) -> None:
    """Price every request with a saved model, without any checks."""
    write_table(
        predict_from_saved_model(
            tables.read_requests(spark, args.requests), args.model, args.model_name
        ),
        args.output,
    )


def quote(spark: SparkSession, args: Args) -> None:
    """Check, price and explain requests."""
    result = run_quoting(
        spark,
        args.model,
        args.requests,
        args.output,
        args.listings,
        args.format,
        args.model_name,
        args.strict,
    )
    result.answers().groupBy("accepted").count().show()


def requote(spark: SparkSession, args: Args) -> None:
    """Price a period's requests and upsert them into the stored quotes."""
    model = load_model(spark, args.model, args.model_name)
    requests = tables.read_requests(spark, args.requests)
    QuoteStore(spark, args.store).upsert(
        price_requests_in_period(
            requests, model, args.model_name, args.since, args.before
        )
    )


def stream_quotes(spark: SparkSession, args: Args) -> None:
    """Quote and explain request files as they arrive."""
    model = load_model(spark, args.model, args.model_name)
    market = build_market_profile(
        tables.read_optional_listings(spark, args.listings, args.format)
    )
    QuoteStream(spark, args.store).start(
        args.requests, model, market, args.interval
    ).awaitTermination()


def stream_ingest(spark: SparkSession, args: Args) -> None:
    """Load Parquet files of CSV lines as they arrive."""
    start_ingest(
        ListingStore(spark, args.store), args.lines, args.interval
    ).awaitTermination()


def watch_requests(spark: SparkSession, args: Args) -> None:
    """Count bad and unusual requests per day as they arrive."""
    monitor = create_request_monitor(
        spark,
        args.requests,
        compute_typical_ranges(_read_listings(spark, args)),
        args.store,
    )
    monitor.start(args.interval).awaitTermination()
    monitor.figures().orderBy("request_day", ascending=False).show()


def watch_errors(spark: SparkSession, args: Args) -> None:
    """Track a saved model's accuracy per brand as Parquet files of listings arrive."""
    monitor = create_error_monitor(
        spark, args.listings, load_model(spark, args.model, args.model_name), args.store
    )
    monitor.start(args.interval).awaitTermination()
    monitor.figures().orderBy("row_count", ascending=False).show()


def report(spark: SparkSession, args: Args) -> None:
    """Show or write one of the ready-made reports."""
    rows = available_reports()[args.name](spark, args.tables)
    (write_table(rows, args.output) if args.output else rows).show()


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the report modules, by name."""
    return {
        name: function
        for module in (
            loading,
            profiles,
            preparation,
            training,
            scoring,
            explaining,
            quoting,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricegrove", description=__doc__)
    parser.add_argument(
        "--work-folder",
        help="where intermediate results go, unless spark.checkpoint.dir says so",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in f"{required} {optional}".split():
            command.add_argument(
                f"--{name}", required=name in required.split(), **_CLI_OPTIONS[name]
            )
        return command

    def add_search(
        command: argparse.ArgumentParser, axes: dict[str, tuple], folds: int
    ) -> None:
        command.add_argument("--folds", type=int, default=folds)
        for axis, values in axes.items():
            flag = "--" + axis.replace("_", "-")
            command.add_argument(
                flag,
                type=type(values[0]),
                nargs="+",
                default=values,
                help=f"default: {values}",
            )

    add(ingest, "lines store", "format")
    add(merge_counts, "lines store", "listings format")
    add(profile, "listings output", "format")
    add(training_set, "listings output", "format")
    add_search(
        add(train_boosted, "listings output", "format"),
        tuning.BOOSTED_AXES,
        tuning.BOOSTED_FOLDS,
    )
    add_search(
        add(train_forest, "ads output", "format"),
        tuning.FOREST_AXES,
        tuning.FOREST_FOLDS,
    )
    fixed = add(export, "listings output", "format")
    for axis in tuning.BOOSTED_AXES:
        default = getattr(BoostingParams(), axis)
        fixed.add_argument(
            "--" + axis.replace("_", "-"), type=type(default), default=default
        )
    add(refit, "model listings output", "format model-name")
    add(serve, "model service", "model-name")
    add(release, "listings store service output", "format")
    add(errors, "model listings output", "format model-name")
    add(price, "model requests output", "model-name")
    add(quote, "model requests output", "listings format model-name strict")
    add(requote, "model requests store", "model-name since before")
    add(stream_quotes, "model requests store", "listings format model-name interval")
    add(stream_ingest, "lines store", "interval")
    add(watch_requests, "requests listings store", "format interval")
    add(watch_errors, "model listings store", "model-name interval")
    add(report, "tables", "output").add_argument(
        "name", choices=sorted(available_reports()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    get_shared_folder(spark, args.work_folder)
    try:
        args.run(spark, args)
    except ModelLoadError as error:
        sys.exit(str(error))


def _read_listings(spark: SparkSession, args: Args) -> DataFrame:
    return tables.read_listings(spark, args.listings, args.format)
