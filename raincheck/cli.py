"""Command-line interface with one subcommand per job, intended for use by a scheduler.

Every job can be retried after a failure; `report` and `predict` need a new output directory. Exit
status 1 means that the job rejected its input, a fetch left grid cells without a valid response,
or a model failed the RMSE quality gate.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from raincheck import schemas
from raincheck.errors import FetchError, ModelError, RaincheckError
from raincheck.functions.clock import local_run_hour, utc_now
from raincheck.jobs import features, load, promotion, scoring, training
from raincheck.jobs.catch_up import catch_up
from raincheck.jobs.city_training import retrain_due_cities, train_per_city
from raincheck.jobs.fetch import fetch_hour
from raincheck.jobs.ingest import ingest
from raincheck.jobs.reports import REPORTS
from raincheck.jobs.retraining import retrain_weekly
from raincheck.jobs.setup import create_warehouse
from raincheck.jobs.verification import audit_runs
from raincheck.models.city_forests import PER_CITY_PARAMS
from raincheck.models.forest import POOLED_PARAMS, ForestParams
from raincheck.models.registry import ALL_CITIES, Registry, filter_for_model
from raincheck.plans.features import CONSISTENT_OPTIONS, FeatureOptions
from raincheck.runtime.scratch import scratch_scope
from raincheck.runtime.session import build_session
from raincheck.schemas import TableSpec
from raincheck.sources.database import Database
from raincheck.sources.dataset import read_table
from raincheck.sources.provider import HttpTransport
from raincheck.sources.table import Table
from raincheck.sources.warehouse import Warehouse
from raincheck.streaming.models import stream_predictions
from raincheck.streaming.runner import Progress, read_file_stream
from raincheck.streaming.warehouse import stream_ingest, stream_star_load

log = logging.getLogger(__name__)

# `add_argument` keyword arguments for each option. Each command lists the options it accepts.
OPTIONS = {
    "--warehouse": dict(required=True, help="folder of the warehouse"),
    "--registry": dict(required=True, help="folder of the model registry"),
    "--landing": dict(required=True, help="folder of the provider's responses"),
    "--sites": dict(required=True, help="list of sites, as Parquet or a .csv file"),
    "--holidays": dict(
        required=True, help="list of holidays, as Parquet or a .csv file"
    ),
    "--requests": dict(
        required=True, help="Parquet folder of captured scoring requests"
    ),
    "--output": dict(required=True, help="folder for the results"),
    "--progress": dict(
        required=True, help="folder in which the stream saves its progress"
    ),
    "--every": dict(
        help='keep running at this interval, such as "1 hour"; else stop when done'
    ),
    "--copy-from": dict(help="dataset folder whose tables to take over"),
    "--history": dict(
        required=True, help="dataset folder with tracking_log and saved_models"
    ),
    "--jdbc-file": dict(
        required=True, type=Path, help="file that holds the database's JDBC URL"
    ),
    "--url": dict(required=True, help="the provider's endpoint"),
    "--key-file": dict(
        required=True, type=Path, help="file that holds the provider's service key"
    ),
    "--at": dict(type=datetime.fromisoformat, help="run time in UTC; now if absent"),
    "--on": dict(
        required=True, type=date.fromisoformat, help="date on which changes take effect"
    ),
    "--consistent": dict(
        action="store_true", help="true calendar, fixed weekdays, noisy label"
    ),
    "--model": dict(
        default=ALL_CITIES, help="a city; the model of all cities if absent"
    ),
    "--by-city": dict(
        action="store_true", help="use each city's own model instead of --model"
    ),
    "--trees": dict(type=int, help="number of trees, instead of the preset"),
    "--depth": dict(type=int, help="greatest depth of a tree, instead of the preset"),
    "--promote": dict(
        action="store_true", help="move passing models to production at once"
    ),
    "--name": dict(required=True, choices=list(REPORTS), help="which report"),
}


class Context:
    """A command's Spark session, parsed arguments, and the resources they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def registry(self) -> Registry:
        return Registry(self.spark, self.args.registry)

    @property
    def sites(self) -> DataFrame:
        return self.read(self.args.sites, schemas.SITES)

    @property
    def holidays(self) -> DataFrame:
        return self.read(self.args.holidays, schemas.HOLIDAYS)

    @property
    def run_time(self) -> datetime:
        return self.args.at or utc_now()

    @property
    def feature_options(self) -> FeatureOptions:
        return CONSISTENT_OPTIONS if self.args.consistent else FeatureOptions()

    @property
    def progress(self) -> Progress:
        """Stream config with a subdirectory per command, so streams can share a checkpoint root."""
        return Progress(f"{self.args.progress}/{self.args.command}", self.args.every)

    def read(self, path: str, spec: TableSpec) -> DataFrame:
        reader = self.spark.read.schema(spec.schema)
        if path.endswith(".csv"):
            return reader.csv(
                path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
            )
        return reader.parquet(path)

    def forest(self, preset: ForestParams) -> ForestParams:
        trees = self.args.trees or preset.n_estimators
        depth = self.args.depth or preset.max_depth
        return replace(preset, n_estimators=trees, max_depth=depth)


Command = Callable[[Context], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("setup", "--warehouse", "--copy-from")
def _setup(job: Context) -> None:
    """Create the warehouse tables, optionally seeding them from an existing dataset."""
    read_source = job.args.copy_from and partial(
        read_table, job.spark, job.args.copy_from
    )
    create_warehouse(job.spark, job.args.warehouse, read_source)


@command("migrate", "--warehouse", "--jdbc-file")
def _migrate(job: Context) -> None:
    """Create the warehouse tables and populate them from a relational database."""
    database = Database(job.args.jdbc_file.read_text().strip())
    create_warehouse(
        job.spark, job.args.warehouse, partial(database.read_foreign, job.spark)
    )


@command("fetch", "--sites", "--output", "--url", "--key-file", "--at")
def _fetch(job: Context) -> None:
    """Fetch the run hour's missing observations for the listed sites into the landing table."""
    transport = HttpTransport(job.args.url, job.args.key_file.read_text().strip())
    landing = Table(job.spark, job.args.output, schemas.RESPONSES)
    missing = fetch_hour(job.sites, landing, transport, job.run_time).missing.count()
    log.info("the responses are in %s", landing.path)
    if missing:
        raise FetchError(
            f"{missing} cells have no good response; a rerun asks for those again"
        )


@command("ingest", "--landing", "--warehouse")
def _ingest(job: Context) -> None:
    """Ingest observation items from landed responses into staging."""
    ingest(job.args.landing, job.warehouse)


@command("load", "--warehouse", "--sites", "--holidays")
def _load(job: Context) -> None:
    """Load the pending staging rows into the star schema."""
    load.load_pending(job.warehouse, job.sites, job.holidays)


@command("backfill", "--warehouse", "--consistent")
def _backfill(job: Context) -> None:
    """Build and store features for the full history."""
    features.backfill(job.warehouse, job.feature_options)


@command("hourly", "--warehouse", "--at", "--consistent")
def _hourly(job: Context) -> None:
    """Build and store the latest feature row for each city."""
    features.hourly(job.warehouse, job.run_time, job.feature_options)


@command(
    "catch-up", "--landing", "--warehouse", "--sites", "--holidays", "--consistent"
)
def _catch_up(job: Context) -> None:
    """Run the ingest, load and hourly feature jobs for all landed data."""
    catch_up(
        job.args.landing, job.warehouse, job.sites, job.holidays, job.feature_options
    )


@command("update-locations", "--warehouse", "--sites", "--on")
def _update_location_dim(job: Context) -> None:
    """Update the location dimension from the site list."""
    load.update_locations(job.warehouse, job.sites, job.args.on)


@command("compact", "--warehouse")
def _compact(job: Context) -> None:
    """Deduplicate dimension rows and compact small files in all main tables."""
    load.compact_warehouse(job.warehouse)


@command("report", "--warehouse", "--name", "--output")
def _report(job: Context) -> None:
    """Write a warehouse report as Parquet."""
    REPORTS[job.args.name](job.warehouse).write.parquet(job.args.output)


@command(
    "train", "--warehouse", "--registry", "--model", "--trees", "--depth", "--promote"
)
def _train(job: Context) -> None:
    """Train, validate and register a single model."""
    name = job.args.model
    data = training.prepare(filter_for_model(job.warehouse.features.read(), name))
    params = job.forest(POOLED_PARAMS if name == ALL_CITIES else ForestParams())
    run = training.train_and_register(
        data, name, job.registry, params, job.args.promote
    )
    if not run.passed:
        raise ModelError(
            f"run {run.run_id} was not registered: its error is {run.rmse:.3f} hours"
        )


@command("train-cities", "--warehouse", "--registry", "--trees", "--depth", "--promote")
def _train_cities(job: Context) -> None:
    """Train, validate and register a model for each city."""
    data = training.prepare(job.warehouse.features.read())
    train_per_city(data, job.registry, job.forest(PER_CITY_PARAMS), job.args.promote)


@command("retrain", "--warehouse", "--registry", "--trees", "--depth", "--at")
def _retrain(job: Context) -> None:
    """Train and promote the all-cities model for each completed week that lacks one."""
    until = local_run_hour(job.run_time)
    retrain_weekly(
        job.warehouse.features.read(), job.registry, job.forest(POOLED_PARAMS), until
    )


@command("retrain-cities", "--warehouse", "--registry", "--trees", "--depth")
def _retrain_cities(job: Context) -> None:
    """Retrain and deploy models for cities whose production model is missing or stale."""
    features_df = job.warehouse.features.read()
    params = job.forest(ForestParams())
    outcomes = (
        retrain_due_cities(features_df, job.registry, params).groupBy("outcome").count()
    )
    log.info("cities by outcome: %s", dict(outcomes.collect()))


@command("verify-models", "--history", "--registry")
def _verify_models(job: Context) -> None:
    """Verify the saved models from past runs and store each run's audit fields."""
    read_history = partial(read_table, job.spark, job.args.history)
    audit_runs(
        read_history(schemas.TRACKING_LOG),
        read_history(schemas.SAVED_MODELS),
        job.registry,
    )


@command("promote", "--registry", "--model")
def _promote(job: Context) -> None:
    """Promote a model's staging version to production and write the deployment record."""
    prod_model = promotion.promote(job.registry, job.args.model)
    log.info(
        "version %d is in production: %s", prod_model.version, prod_model.artifact_uri
    )


@command("score", "--requests", "--registry", "--model", "--by-city", "--output")
def _score(job: Context) -> None:
    """Score captured requests with the production model."""
    requests = job.read(job.args.requests, schemas.SCORING_REQUESTS)
    if job.args.by_city:
        scoring.answer_requests_by_city(requests, job.registry, job.args.output)
    else:
        scoring.answer_requests(requests, job.registry, job.args.output, job.args.model)


@command("predict", "--warehouse", "--registry", "--model", "--by-city", "--output")
def _predict(job: Context) -> None:
    """Write the feature rows with the production model's predictions as Parquet."""
    features_df = job.warehouse.features.read()
    name = job.args.model
    if job.args.by_city:
        scored = scoring.score_by_city(features_df, job.registry)
    else:
        scored = scoring.score_with_alias(
            filter_for_model(features_df, name), job.registry, name
        )
    scored.write.parquet(job.args.output)


@command("stream-ingest", "--landing", "--warehouse", "--progress", "--every")
def _stream_ingest(job: Context) -> None:
    """Stage the response files that have landed since the last run."""
    source_args = job.spark, job.args.landing, schemas.RESPONSES
    responses = Table.at(*source_args) or read_file_stream(*source_args)
    stream_ingest(responses, job.progress, job.warehouse).awaitTermination()


@command("stream-load", "--warehouse", "--sites", "--holidays", "--progress", "--every")
def _stream_load(job: Context) -> None:
    """Load the rows that have been staged since the last run."""
    warehouse = job.warehouse
    lookups = (job.sites, job.holidays)
    staged = warehouse.staging.rows
    stream_star_load(
        staged, job.progress, warehouse, *lookups, acknowledge=True
    ).awaitTermination()


@command(
    "stream-score",
    "--requests",
    "--registry",
    "--model",
    "--output",
    "--progress",
    "--every",
)
def _stream_score(job: Context) -> None:
    """Score the requests that have been captured since the last run."""
    requests = read_file_stream(job.spark, job.args.requests, schemas.SCORING_REQUESTS)
    args = job.args
    query = stream_predictions(
        requests, job.progress, job.registry, args.output, args.model
    )
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="raincheck", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, command=name)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("raincheck").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(Context(spark, args))
    except RaincheckError as error:
        log.error("%s", error)
        return 1
    return 0
