"""Subcommand for scoring new fixes with a saved model."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wakeline.analytics.ports import passages, port_calls
from wakeline.cli.options import OUTPUT_OPTION, command, write_or_show, option
from wakeline.jobs.fixes import read_stored_fixes
from wakeline.models import arrival, fishing, forecast, next_port, vessel_type

# Model kind -> (model class, example builder). Track models need only fixes; voyage models also need ports.
TRACK_MODELS = {
    "vessel-type": (vessel_type.VesselTypeModel, vessel_type.vessel_examples),
    "fishing": (fishing.FishingModel, fishing.fishing_examples),
    "forecast": (forecast.ForecastModel, forecast.forecast_examples),
}
VOYAGE_MODELS = {
    "arrival": (arrival.ArrivalModel, arrival.arrival_examples),
    "next-port": (
        next_port.NextPortModel,
        lambda *tables: next_port.departure_examples(passages(port_calls(*tables))),
    ),
}


@command(
    option("kind", "the kind of model", choices=[*TRACK_MODELS, *VOYAGE_MODELS]),
    option("--model-dir", "the folder in which 'query --model-dir' stored the model"),
    option("--fixes", "the stored table of fixes"),
    option(
        "--ports", "the Parquet table of ports, for models of voyages", default=None
    ),
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of fixes with a saved model, without retraining."""
    tables = [read_stored_fixes(spark, args.fixes)]
    if args.kind in VOYAGE_MODELS:
        if not args.ports:
            raise SystemExit(f"The {args.kind} model needs --ports")
        tables.append(spark.read.parquet(args.ports))
    model_cls, build_examples = (TRACK_MODELS | VOYAGE_MODELS)[args.kind]
    predictions = model_cls(args.model_dir).score(build_examples(*tables))
    write_or_show(
        predictions.select(*(name for name in model_cls.output if name != "held_out")),
        args,
    )
