"""Command-line interface for the main job: ``python -m pricebars --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pricebars.operators.indicators import DEFAULT_WINDOWS, IndicatorWindows
from pricebars.plans.build import BuildResult, build_dataset
from pricebars.validation import InputError

log = logging.getLogger(__name__)


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job's options, combining the two window options into ``windows``."""
    parser = argparse.ArgumentParser(
        prog="pricebars",
        description="Turn per-ticker CSV files and a listing file into enriched Parquet.",
        epilog="Paths may be URIs, such as hdfs://... or s3a://...",
    )
    add_arg = parser.add_argument
    add_arg("--prices-path", required=True, help="folder of <ticker>.csv files")
    add_arg("--metadata-path", required=True, help="the listing CSV")
    add_arg("--output-path", required=True, help="folder that the dataset replaces")
    add_arg(
        "--ma-windows",
        default=",".join(map(str, DEFAULT_WINDOWS.means)),
        help="rows per mean",
    )
    add_arg(
        "--vol-window",
        default=DEFAULT_WINDOWS.volatility,
        type=int,
        help="rows of returns",
    )
    add_arg(
        "--file-glob", help="read the files that match this, instead of all CSV files"
    )
    add_arg(
        "--keep-extra-columns",
        action="store_true",
        help="keep columns beyond the seven",
    )
    add_arg(
        "--multi-line-listings",
        action="store_true",
        help="let quoted fields span lines",
    )
    add_arg("--table", help="also register the dataset in the catalog under this name")
    add_arg("--app-name", default="pricebars", help="the name that the cluster shows")
    options = parser.parse_args(argv)
    try:
        options.windows = IndicatorWindows.parse(options.ma_windows, options.vol_window)
    except ValueError as error:
        parser.error(str(error))
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> BuildResult:
    """Run the job on a SparkSession managed by the caller."""
    return build_dataset(
        spark,
        options.prices_path,
        options.metadata_path,
        options.output_path,
        options.windows,
        file_glob=options.file_glob,
        keep_extra_columns=options.keep_extra_columns,
        multi_line_listings=options.multi_line_listings,
        table=options.table,
    )


def run_in_own_session(app_name: str, job: Callable[[SparkSession], object]) -> int:
    """Run ``job`` with logging enabled and return the exit code: 1 for invalid input, else 0."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricebars").setLevel(logging.INFO)
    with SparkSession.builder.appName(app_name).getOrCreate() as spark:
        try:
            job(spark)
        except InputError as error:
            log.error("%s", error)
            return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_options(argv)
    return run_in_own_session(options.app_name, lambda spark: run(spark, options))
