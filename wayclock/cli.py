"""Travel-time analytics and forecasts on Spark. Each command runs one job on the given paths."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wayclock import plans, schemas
from wayclock.functions.metrics import format_decimal
from wayclock.functions.routes import LABEL_SEPARATOR
from wayclock.jobs import forecasting, from_csv, ingest, training
from wayclock.operators.artifacts import Artifacts
from wayclock.operators.fitting import TrainingSettings
from wayclock.operators.routes import distinct_routes, list_routes
from wayclock.operators.shared_model import SharedSettings
from wayclock.operators.validation import SearchGrid
from wayclock.runtime import build_session, scratch_scope
from wayclock.sources.feature_store import FeatureStore
from wayclock.sources.formats import (
    CLEANED_CSV,
    RAW_CSV,
    REQUESTS_JSON,
    RESPONSES_JSON,
    Format,
    JsonLines,
    Parquet,
    read_folder,
    read_table,
)
from wayclock.sources.model_store import ModelStore
from wayclock.sources.store import publish
from wayclock.sources.unnumbered import is_unnumbered, read_unnumbered
from wayclock.streaming import features as feature_streams
from wayclock.streaming import ingest as ingest_streams
from wayclock.streaming import serving
from wayclock.streaming.runner import StreamRunner

MAX_DISPLAY_ROWS = 30


@dataclasses.dataclass(frozen=True)
class RouteSelector:
    label: str | None = None
    origin: str | None = None
    destination: str | None = None

    def names(self) -> list[str]:
        names = (
            self.label.split(LABEL_SEPARATOR)
            if self.label
            else [self.origin, self.destination]
        )
        if len(names) != 2 or None in names:
            raise SystemExit(
                f"give --label 'A{LABEL_SEPARATOR}B', or --origin and --destination"
            )
        return names


def _published(df: DataFrame, output: str | None) -> DataFrame:
    return publish(df, output) if output else df


class Commands:
    """Every public method is a command, and its parameters are the command's options."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _history(self, path: str) -> DataFrame:
        if is_unnumbered(self.spark, path, CLEANED_CSV):
            return read_unnumbered(self.spark, path, CLEANED_CSV)
        parquet_format = Parquet(f"source string, {schemas.HISTORY}")
        return read_table(self.spark, path, parquet_format, CLEANED_CSV)

    def _raw(self, path: str) -> DataFrame:
        return read_table(self.spark, path, Parquet(schemas.RAW), RAW_CSV)

    def _table(self, path: str, schema: str) -> DataFrame:
        return read_table(self.spark, path, Parquet(schema), JsonLines(schema))

    def _artifacts(self, path: str) -> Artifacts:
        store = ModelStore(self.spark, path)
        if not store.batches():
            raise SystemExit(
                f"{path} holds no models; fill it with train or import-models"
            )
        return store.load()

    def _stream(self, file_format: Format, path: str) -> DataFrame:
        return read_folder(self.spark.readStream, file_format, path)

    def collect(self, landing: str, raw: str, rejects: str):
        """Append landed JSON responses to the raw store, and quarantine the failed polls."""
        return ingest.collect(self.spark, landing, raw, rejects)

    def clean(self, raw: str, cleaned: str):
        """Clean a directory of raw CSV files and write the rows to the cleaned store."""
        return ingest.clean_csv(self.spark, raw, cleaned)

    def clean_new(self, raw: str, cleaned: str):
        """Incrementally clean the batches added to a raw store since the last run."""
        return ingest.clean_new_batches(self.spark, raw, cleaned)

    def reclean(self, raw: str, table: str):
        """Reparse raw values with the corrected rules and merge them into a cleaned table."""
        return f"{ingest.reclean(self._raw(raw), table)} rows corrected"

    def import_csv(self, csv: str, store: str, cleaned: bool = False):
        """Import six-column raw or cleaned CSV files, assigning each record a sequence number."""
        return ingest.import_csv(
            self.spark, csv, store, CLEANED_CSV if cleaned else RAW_CSV
        )

    def load_history(self, cleaned: str, history: str, source: str = "history"):
        """Load cleaned CSV files into the history table."""
        return ingest.load_history(self.spark, cleaned, history, source)

    def extend_history(
        self, raw: str, history: str, source: str = "raw", strict: bool = False
    ):
        """Clean raw rows into the history table. Strict mode fails on unparseable timestamps."""
        job = ingest.extend_history_strictly if strict else ingest.extend_history
        return job(self._raw(raw), history, source)

    def routes(self, history: str, output: str | None = None):
        """List the selectable routes in order of first appearance."""
        return _published(list_routes(self._history(history)), output).orderBy(
            "position"
        )

    def audit(self, models: str, history: str, output: str | None = None):
        """Check whether each route's scaler and model exist and match."""
        routes_df = distinct_routes(self._history(history))
        audit_df = ModelStore(self.spark, models).load().audit(routes_df)
        return _published(
            audit_df.withColumnRenamed("in_catalog", "in_history"), output
        )

    def import_models(self, saved_scalers: str, saved_models: str, models: str):
        """Replace the contents of a model store with existing scaler and model tables."""
        scalers_df = self._table(saved_scalers, schemas.SCALERS)
        models_df = self._table(saved_models, schemas.MODELS)
        return (
            ModelStore(self.spark, models)
            .add(scalers_df, models_df, replaces=True)
            .versions()
        )

    def compact_features(self, features: str):
        """Compact a feature table into a single batch. Its stream must be stopped."""
        FeatureStore(self.spark, features).compact()

    def compact_models(self, models: str):
        """Compact a model store, keeping only each route's latest scaler and model."""
        return ModelStore(self.spark, models).compact().versions()

    def train(self, history: str, models: str, settings: TrainingSettings):
        """Train and save a scaler and a network for every route with enough history."""
        return training.train_routes(self._history(history), models, settings)

    def retrain_broken(self, history: str, models: str, settings: TrainingSettings):
        """Train only the routes whose artifacts are missing or mismatched."""
        return training.retrain_broken(self._history(history), models, settings).drop(
            "weights"
        )

    def train_further(self, history: str, models: str, run_name: str, epochs: int = 10):
        """Continue training every saved model on the current history, once per run name."""
        return training.train_further(self._history(history), models, run_name, epochs)

    def train_shared(self, history: str, output: str, settings: SharedSettings):
        """Train one network on all routes together."""
        return training.train_shared_network(self._history(history), output, settings)

    def tune(
        self, history: str, models: str, grid: SearchGrid, settings: TrainingSettings
    ):
        """Tune hyperparameters per route, and save each route's best network."""
        return training.tune_routes(self._history(history), models, grid, settings)

    def holdout(self, history: str, output: str, settings: TrainingSettings):
        """Measure forecast accuracy on each route's latest fifth of samples."""
        return publish(
            training.evaluate_on_holdout(self._history(history), settings), output
        )

    def evaluate(self, catalog: str, history: str, models: str, output: str):
        """Backtest the saved model of every catalogued route."""
        routes_df = self._table(catalog, schemas.CATALOG)
        return forecasting.evaluate(
            routes_df, self._history(history), self._artifacts(models), output
        )

    def build_models(
        self, raw: str, catalog: str, output: str, settings: TrainingSettings
    ):
        """Clean six-column raw CSV files, train every route, and report on the catalogued ones."""
        return from_csv.build_models(
            raw, self._table(catalog, schemas.CATALOG), output, settings
        )

    def pages(
        self, cleaned: str, models: str, output: str, clock: str = "", label: str = ""
    ):
        """Publish route pages from six-column cleaned CSV files, as of now or an ISO timestamp."""
        as_of = datetime.fromisoformat(clock) if clock else None
        return from_csv.publish_pages(
            self.spark, cleaned, models, output, as_of, label or None
        )

    def forecast(
        self, history: str, models: str, route: RouteSelector, hour: int | None = None
    ):
        """Show one route's recent trend and its forecast for an hour (default: the current hour)."""
        inputs = self._history(history), self._artifacts(models)
        hour = datetime.now().hour if hour is None else hour
        forecast_df, trend_df = forecasting.look_up_route(*inputs, *route.names(), hour)
        _show_result(
            trend_df.select(
                "observed_at", format_decimal("smoothed", 2).alias("minutes")
            )
        )
        return forecast_df.withColumn(
            "predicted_mins", format_decimal("predicted_mins", 2)
        )

    def answer(self, requests: str, history: str, models: str, output: str):
        """Answer a log of forecast requests."""
        requests_df = self._table(requests, schemas.REQUESTS)
        return forecasting.answer(
            requests_df, self._history(history), self._artifacts(models), output
        )

    def forecast_hours(self, history: str, models: str, output: str):
        """Replace the lookup table of every route's forecast for each hour of the day."""
        inputs = self._history(history), self._artifacts(models)
        return forecasting.publish_hourly_forecasts(*inputs, output)

    def run_all(
        self, landing: str, raw: str, history: str, models: str, output: str, hour: int
    ):
        """Run the full pipeline: collect, clean, extend the history and forecast every route."""
        responses_df = read_table(
            self.spark, landing, Parquet(schemas.RESPONSES), RESPONSES_JSON
        )
        inputs = responses_df, self._raw(raw), self._history(history)
        return forecasting.run_all_stages(
            *inputs, self._artifacts(models), output, hour
        )

    def query(self, name: str, snapshot: str, output: str):
        """Run a query from wayclock.plans on a snapshot directory, and publish its result."""
        queries = plans.all_queries()
        if name not in queries:
            raise SystemExit(f"unknown query {name}; choose from {', '.join(queries)}")
        return publish(queries[name](self.spark, snapshot), output)

    def stream_collect(self, landing: str, raw: str, rejects: str, run: StreamRunner):
        """Ingest responses as they arrive in the landing directory."""
        responses_df = self._stream(RESPONSES_JSON, landing)
        ingest_streams.start_collect_stream(
            responses_df, raw, rejects, run
        ).awaitTermination()

    def stream_clean(self, raw: str, cleaned: str, run: StreamRunner):
        """Clean raw CSV files as they arrive."""
        ingest_streams.start_clean_stream(
            self._stream(RAW_CSV, raw), cleaned, run
        ).awaitTermination()

    def stream_latest(self, landing: str, output: str, run: StreamRunner):
        """Maintain a table of every route's latest travel time."""
        responses_df = self._stream(RESPONSES_JSON, landing)
        ingest_streams.start_latest_travel_time_stream(
            responses_df, output, run
        ).awaitTermination()

    def stream_health(self, landing: str, output: str, run: StreamRunner):
        """Maintain counts of accepted and failed polls per ten-minute window."""
        responses_df = self._stream(RESPONSES_JSON, landing)
        ingest_streams.start_poll_health_stream(
            responses_df, output, run
        ).awaitTermination()

    def stream_features(self, cleaned: str, output: str, run: StreamRunner):
        """Update the feature table as cleaned CSV files arrive."""
        cleaned_df = self._stream(CLEANED_CSV, cleaned)
        feature_streams.start_feature_stream(cleaned_df, output, run).awaitTermination()

    def stream_trends(self, cleaned: str, output: str, run: StreamRunner):
        """Update every route's recent trend as cleaned CSV files arrive."""
        cleaned_df = self._stream(CLEANED_CSV, cleaned)
        feature_streams.start_trend_stream(cleaned_df, output, run).awaitTermination()

    def stream_forecasts(
        self, cleaned: str, models: str, output: str, run: StreamRunner
    ):
        """Update every route's latest forecast as cleaned CSV files arrive."""
        inputs = self._stream(CLEANED_CSV, cleaned), self._artifacts(models)
        feature_streams.start_live_forecast_stream(
            *inputs, output, run
        ).awaitTermination()

    def stream_answers(
        self, requests: str, history: str, models: str, output: str, run: StreamRunner
    ):
        """Answer requests as their JSON files arrive."""
        requests_df = self._stream(REQUESTS_JSON, requests)
        artifacts = self._artifacts(models)
        serving.start_answer_stream(
            requests_df, self._history(history), artifacts, output, run
        ).awaitTermination()

    def stream_alerts(self, raw: str, models: str, output: str, run: StreamRunner):
        """Log incoming readings that fall outside their route's training range."""
        inputs = self._stream(RAW_CSV, raw), self._artifacts(models)
        serving.start_alert_stream(*inputs, output, run).awaitTermination()


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(func).parameters.values() if p.name != "self"]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add one CLI option per parameter, expanding dataclasses into one option per field."""
    for parameter in _get_parameters(func):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=next(iter(get_args(param_type)), param_type),
                nargs="+" if get_origin(param_type) is Sequence else None,
                default=parameter.default,
                help=f"default: {parameter.default}",
            )


def _call_with_options(func: Callable, options: argparse.Namespace):
    def resolve_argument(parameter: inspect.Parameter):
        if dataclasses.is_dataclass(parameter.annotation):
            return _call_with_options(parameter.annotation, options)
        return getattr(options, parameter.name)

    return func(*map(resolve_argument, _get_parameters(func)))


def _show_result(result) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wayclock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            help_kwargs = {"help": method.__doc__, "description": method.__doc__}
            _add_options(
                subparsers.add_parser(name.replace("_", "-"), **help_kwargs), method
            )
    options = parser.parse_args(argv)
    spark = spark or build_session(f"wayclock {options.command}")
    with scratch_scope():
        _show_result(
            _call_with_options(
                getattr(Commands(spark), options.command.replace("-", "_")), options
            )
        )
