"""The main job, which builds the enriched dataset from a price folder and a listing file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricebars.operators import reports
from pricebars.operators.enrichment import enrich
from pricebars.operators.indicators import DEFAULT_WINDOWS, IndicatorWindows
from pricebars.operators.series import Series
from pricebars.schema import BAR_COLUMNS
from pricebars.sources import datasets, filesystem
from pricebars.sources.listing_files import load_listings
from pricebars.sources.price_files import load_prices
from pricebars.sources.scratch import materialize
from pricebars.validation import InputError

log = logging.getLogger(__name__)

# Break date ties by bar values, so results do not depend on file or line order.
SERIES_BY_BAR_VALUES = Series(("symbol",), BAR_COLUMNS)

MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class BuildResult:
    """The published dataset, read back from storage, and its reports."""

    dataset: DataFrame
    ingested: reports.Counts
    enriched: reports.Counts
    preview: DataFrame
    summary: DataFrame


def build_dataset(
    spark: SparkSession,
    prices_path: str,
    listings_path: str,
    output_path: str,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
    *,
    file_glob: str | None = None,
    keep_extra_columns: bool = False,
    multi_line_listings: bool = False,
    table: str | None = None,
) -> BuildResult:
    """Validate both inputs, add indicators and listings, and write Parquet partitioned by symbol.

    All validation runs before the write, so an ``InputError`` leaves ``output_path`` unchanged.
    Reports are computed from the written files, which remain available as the ``prices_enriched``
    view. If ``table`` is set, the dataset is also registered in the catalog under that name.
    """
    for path in (prices_path, listings_path):
        if filesystem.is_subpath(spark, path, output_path):
            raise InputError(f"replacing {output_path} would destroy the input {path}")
    prices = load_prices(spark, prices_path, file_glob, keep_extra_columns)
    if prices.counts.num_rows == 0:
        raise InputError(f"the price files in {prices_path} have no rows")
    listings = load_listings(spark, listings_path, multi_line_listings)
    series = Series(
        SERIES_BY_BAR_VALUES.keys,
        (*SERIES_BY_BAR_VALUES.order, "bar_id"),
        prices.longest,
    )
    enriched_df = enrich(prices.bars, listings, windows, series).drop("bar_id")
    log.info("enriched schema:\n%s", enriched_df.schema.treeString().rstrip())
    if table is None:
        datasets.write_by_symbol(enriched_df, output_path, allow_empty=True)
    else:
        datasets.write_table(enriched_df, table, output_path)

    dataset = datasets.read_by_symbol(spark, output_path, enriched_df.schema)
    view = reports.register_view(dataset)
    totals = Observation()
    metrics = F.sum("num_rows").alias("num_rows"), count("*").alias("num_symbols")
    summary_df = materialize(
        reports.summary(view, windows).observe(totals, *metrics), "summary"
    )
    result = BuildResult(
        dataset=dataset,
        ingested=prices.counts,
        enriched=reports.log_counts("enriched", reports.Counts(**totals.get)),
        preview=reports.preview(
            view, windows, SERIES_BY_BAR_VALUES, symbols=summary_df
        ),
        summary=summary_df.orderBy("symbol"),
    )
    _log_head("preview", result.preview)
    _log_head("summary", result.summary)
    return result


def _log_head(title: str, report: DataFrame) -> None:
    lines = [report.columns, *report.take(MAX_LOGGED_ROWS)]
    log.info("%s:\n%s", title, "\n".join("\t".join(map(str, line)) for line in lines))
