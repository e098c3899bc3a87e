"""Subcommands for the named queries and for ad hoc SQL."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from wakeline.cli.options import OUTPUT_OPTION, command, write_or_show, option
from wakeline.operators.explore import DEFAULT_VIEW, latest_events, run_sql
from wakeline.plans import (
    archive,
    downloads,
    events,
    feed,
    live,
    models,
    ports,
    stored,
    tracks,
    traffic,
)
from wakeline.sources.versioned import open_table, read_any_table

QUERIES = {
    name: function
    for module in (
        archive,
        downloads,
        events,
        stored,
        feed,
        tracks,
        ports,
        traffic,
        live,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_TABLE = option(
    "--table",
    "a Parquet table, or the folder 'table' under the root of any streaming job",
)


@command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:28} {function.__doc__}")


@command(
    option("name", "the query; see 'queries'", choices=list(QUERIES), metavar="NAME"),
    option("--data", "the data folder"),
    option(
        "--fixes",
        "for a query over tracks: a stored table of fixes to start from",
        default=None,
    ),
    option(
        "--model-dir",
        "for a query that trains a model: a new folder to keep the model in",
        default=None,
    ),
    OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query_fn, kwargs = QUERIES[args.name], {
        name: value for name in ("fixes", "model_dir") if (value := getattr(args, name))
    }
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(
            f"--{min(unsupported).replace('_', '-')} doesn't apply to {args.name}"
        )
    write_or_show(query_fn(spark, args.data, **kwargs), args)


@command(
    option("statement", "a SQL query"),
    _TABLE,
    option("--view", "the table's name in SQL", default=DEFAULT_VIEW),
    OUTPUT_OPTION,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a stored table."""
    write_or_show(
        run_sql(read_any_table(spark, args.table), args.statement, args.view), args
    )


@command(_TABLE, option("--count", "how many events to show", type=int, default=10))
def latest(spark: SparkSession, args: Namespace) -> None:
    """Show the most recently processed events of a valid table."""
    latest_events(read_any_table(spark, args.table), args.count).show(
        args.count, truncate=False
    )


@command(_TABLE)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List a versioned table's obsolete paths, for deletion with external storage tools."""
    if table := open_table(spark, args.table):
        for path in table.superseded_paths():
            print(path)
