"""Run the jobs and named queries of the flight delay library."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blocktime import schemas
from blocktime.errors import BlocktimeError
from blocktime.functions.dates import utc_now
from blocktime.ml.registry import compare_runs
from blocktime.ml.samples import Samples
from blocktime.ml.selection import SELECTED_SLOTS
from blocktime.ml.tuning import TRIALS
from blocktime.operators.features import labelled_feature_rows
from blocktime.operators.silver import EXCLUDED_YEAR
from blocktime.plans import dashboard, lookups, serving, tables, training, tree_study
from blocktime.plans.bronze import ingest_deliveries
from blocktime.plans.medallion import LAYERS, refresh_history
from blocktime.plans.outcomes import backfill_outcomes
from blocktime.plans.reports import Report, as_json
from blocktime.plans.silver import merge_deliveries, get_or_build_history
from blocktime.queries.by_name import discover_queries
from blocktime.session import build_session
from blocktime.sources.formats import read_source, write_source
from blocktime.sources.lake import Batch, Lake
from blocktime.streaming import deliveries, payloads, scores
from blocktime.streaming.landing import Landing

MAX_DISPLAY_ROWS = 50
STREAMS = ("deliveries", "flights", "scores", "alerts", "predictions")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Reports are printed as JSON and DataFrames as tables."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blocktime").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result = options.run(
            Lake(spark, options.lake, options.database) if "lake" in options else spark,
            options,
        )
    except BlocktimeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(as_json(result))
    return 0


def _ingest(lake: Lake, options: Namespace) -> Report:
    """Ingest delivered CSV files into bronze, quarantining malformed lines."""
    return ingest_deliveries(lake, options.source)


def _refresh(lake: Lake, options: Namespace) -> Report:
    """Refresh the bronze, silver and gold layers; safe to rerun after an interruption."""
    return refresh_history(lake, options.source, options.excluded_year, options.up_to)


def _merge(lake: Lake, options: Namespace) -> Report:
    """Merge a table of delivered lines into silver."""
    return merge_deliveries(
        lake, _read(lake, options.lines, schemas.DELIVERY_LINE), options.excluded_year
    )


def _select(lake: Lake, options: Namespace) -> DataFrame:
    """Select the most important feature slots and write the reduced training sets."""
    return training.select_features(lake, options.slots).orderBy("importance_rank")


def _train(lake: Lake, options: Namespace) -> Report | DataFrame:
    """Train and register the delay models."""
    if options.kind == "baseline":
        return training.train_baseline_models(lake)
    if options.kind == "compact":
        return training.train_compact_models(
            lake, labelled_feature_rows(lake.read(tables.SILVER))
        )
    return training.train_delay_models(lake, options.trials)


def _runs(lake: Lake, options: Namespace) -> DataFrame:
    """Compare models across logged training runs, newest first."""
    return compare_runs(lake).orderBy(["run_id", "model"], ascending=[False, True])


def _serve(lake: Lake, options: Namespace) -> Report:
    """Build features, predictions and alternatives from API payloads and user requests."""
    responses_df = _read(lake, options.responses, schemas.API_RESPONSE)
    requests_df = _read(lake, options.requests, schemas.LOOKUP_REQUEST)
    return serving.refresh_serving(
        lake,
        get_or_build_history(lake),
        Batch.new(options.batch_id),
        responses_df,
        requests_df,
    )


def _score(lake: Lake, options: Namespace) -> Report:
    """Rescore stored lookups, for example after training new models."""
    score_fn = (
        serving.score_lookups_by_phase if options.by_phase else serving.score_lookups
    )
    return score_fn(lake, Batch.new(options.batch_id), options.lookup_batch_id)


def _publish(lake: Lake, options: Namespace) -> Report:
    """Publish externally computed raw model scores as predictions and recommendations."""
    return serving.publish_scores(
        lake,
        _read(lake, options.scores, schemas.FLIGHT_SCORE),
        Batch.new(options.batch_id),
    )


def _backfill(lake: Lake, options: Namespace) -> Report:
    """Backfill actual outcomes for published scores computed before the flight landed."""
    return backfill_outcomes(lake)


def _dashboard(lake: Lake, options: Namespace) -> DataFrame:
    """Refresh all dashboard tiles."""
    filters = dashboard.Filters(
        options.first_date,
        options.last_date,
        options.airline,
        options.risk,
        options.latest,
    )
    flight = (options.flight_airline, options.flight_number)
    return dashboard.refresh_dashboard(lake, options.now or utc_now(), flight, filters)


def _study(lake: Lake, options: Namespace) -> DataFrame:
    """Compare tree models on prepared training and test CSV files."""
    samples = Samples.from_csv(lake.spark, options.train_csv, options.test_csv)
    return tree_study.compare_models(lake, samples, options.keep_incomplete)


def _stream(lake: Lake, options: Namespace) -> Report:
    """Run a streaming job on a landing directory."""
    landing = Landing(options.landing, options.format, interval=options.interval)
    partition_unit = options.partition_unit
    launchers = {
        "deliveries": lambda: deliveries.stream_deliveries(lake, landing),
        "flights": lambda: payloads.stream_current_flights(
            lake, landing, get_or_build_history(lake), partition_unit
        ),
        "scores": lambda: payloads.stream_scores(
            lake, landing, get_or_build_history(lake)
        ),
        "alerts": lambda: scores.stream_high_risk_alerts(lake, landing),
        "predictions": lambda: scores.stream_current_predictions(
            lake, landing, partition_unit
        ),
    }
    launchers[options.job]().awaitTermination()
    return {"stream": options.job, "caught_up": True}


def _reset_lookups(lake: Lake, options: Namespace) -> Report:
    """Drop the lookup silver and gold tables."""
    return lookups.reset_lookups(lake)


def _sql(lake: Lake, options: Namespace) -> DataFrame:
    """Run Spark SQL over the lake's tables."""
    lake.create_views()
    return lake.spark.sql(options.statement)


def _query(spark: SparkSession, options: Namespace) -> Report | DataFrame:
    """Run a named query on a directory of input tables."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output is None:
        return result_df
    write_source(result_df, options.output)
    return {"query": options.name, "output": options.output}


def _read(lake: Lake, path: str | None, schema: StructType) -> DataFrame | None:
    return None if path is None else read_source(lake.spark, path, schema)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="blocktime", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, like local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(func: Callable, requires_lake: bool = True) -> Callable:
        """Register a subcommand handled by `func` and return its `add_argument` method."""
        command = subparsers.add_parser(
            func.__name__[1:].replace("_", "-"),
            help=func.__doc__,
            description=func.__doc__,
        )
        command.set_defaults(run=func)
        if requires_lake:
            command.add_argument("lake", help="root folder of the lake")
            command.add_argument(
                "--database",
                default="blocktime",
                help="catalog database of the lake's tables",
            )
        return command.add_argument

    batch_id_help = (
        "give the id of a stopped run to finish it without appending anything twice"
    )

    add = add_command(_ingest)
    add("source", help="CSV file, folder or glob pattern")

    add = add_command(_refresh)
    add(
        "source",
        nargs="?",
        help="flight records as .csv, .json, .parquet or table folder; default: stored bronze",
    )
    add("--excluded-year", type=int, default=EXCLUDED_YEAR)
    add("--up-to", choices=LAYERS, default="gold")

    add = add_command(_merge)
    add("lines", help="table of line_id, file_name, line_no, arrived_at and line_text")
    add("--excluded-year", type=int, default=EXCLUDED_YEAR)

    add = add_command(_select)
    add("--slots", type=int, default=SELECTED_SLOTS, help="how many slots to keep")

    add = add_command(_train)
    add("--kind", choices=("tuned", "baseline", "compact"), default="tuned")
    add(
        "--trials",
        type=int,
        default=TRIALS,
        help="settings to try for each tuned model",
    )

    add_command(_runs)

    add = add_command(_serve)
    add("--responses", help="stored answers of the flight status service")
    add("--requests", help="lookup forms as users typed them")
    add("--batch-id", help=batch_id_help)

    add = add_command(_score)
    add(
        "--by-phase",
        action="store_true",
        help="one row per phase, from the compact models",
    )
    add("--lookup-batch-id", help="default: all stored lookups")
    add("--batch-id", help=batch_id_help)

    add = add_command(_publish)
    add("scores", help="table of the four models' probabilities")
    add("--batch-id", help=batch_id_help)

    add_command(_backfill)

    add = add_command(_dashboard)
    add(
        "--now",
        type=datetime.fromisoformat,
        help="the present, in UTC unless it names an offset",
    )
    add("--first-date", type=date.fromisoformat)
    add("--last-date", type=date.fromisoformat)
    add("--airline", help="airline code")
    add("--risk", choices=("High", "Medium", "Low"))
    add(
        "--latest",
        action="store_true",
        help="count each flight once, by its newest prediction",
    )
    add("--flight-airline", default="", help="airline code for the flight lookup tile")
    add(
        "--flight-number",
        type=int,
        default=0,
        help="flight number for the flight lookup tile",
    )

    add = add_command(_study)
    add("train_csv")
    add("test_csv")
    add(
        "--keep-incomplete",
        action="store_true",
        help="keep rows with gaps, and train boosting that accepts them",
    )

    add = add_command(_stream)
    add("job", choices=STREAMS)
    add("landing", help="folder in which files arrive")
    add("--format", choices=("parquet", "json"), default="parquet")
    add(
        "--partition-unit",
        choices=("day", "month"),
        default="day",
        help="what folding in a changed flight rewrites",
    )
    add("--interval", help="like '1 minute'; default: take what has landed, then stop")

    add_command(_reset_lookups)

    add = add_command(_sql)
    add("statement")

    add = add_command(_query, requires_lake=False)
    add(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("data_dir", help="folder with the input tables as <table>.parquet")
    add(
        "--output",
        help="new folder to write the result to, in the format that its suffix names",
    )
    return parser
