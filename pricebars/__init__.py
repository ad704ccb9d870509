"""Spark jobs for daily price series: ingestion, indicators, storage, analytics and models.

The main job and its steps are re-exported here.
"""

import sys

from pyspark import cloudpickle
from pricebars.operators.indicators import IndicatorWindows, with_indicators
from pricebars.operators.series import Series
from pricebars.plans.build import build_dataset
from pricebars.sources.datasets import read_by_symbol, write_by_symbol
from pricebars.sources.listing_files import load_listings
from pricebars.sources.price_files import load_prices
from pricebars.validation import InputError

__version__ = "0.1.0"

__all__ = [
    "IndicatorWindows",
    "InputError",
    "Series",
    "build_dataset",
    "load_listings",
    "load_prices",
    "read_by_symbol",
    "with_indicators",
    "write_by_symbol",
]

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
