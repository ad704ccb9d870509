"""Command-line interface for the built-in queries: ``python -m pricebars.queries --help``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pricebars import queries
from pricebars.cli import run_in_own_session


def available_queries(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_options(
    argv: Sequence[str] | None = None, package: ModuleType = queries
) -> argparse.Namespace:
    module_names = (module.name for module in pkgutil.iter_modules(package.__path__))
    modules = (
        importlib.import_module(f".{name}", package.__name__) for name in module_names
    )
    parser = argparse.ArgumentParser(
        prog=package.__name__, description="Run one query."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in available_queries(modules).items():
        doc = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=doc.replace("%", "%%"), description=doc
        )
        command.set_defaults(query=query, output_dir=None)
        command.add_argument("data_dir", help="folder of the <table>.parquet inputs")
        command.add_argument(
            "--save", help="write the result to this new folder; else show it"
        )
        if "output_dir" in inspect.signature(query).parameters:
            command.add_argument("--output-dir", help="where the job keeps its tables")
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected query on a caller-managed SparkSession."""
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    result = options.query(spark, options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None, package: ModuleType = queries) -> int:
    options = parse_options(argv, package)
    return run_in_own_session(
        f"pricebars {options.name}", lambda spark: run(spark, options)
    )
