"""Entry point for the corpus queries: ``python -m pricebars.llm --help``."""

import sys

from pricebars import llm
from pricebars.queries.cli import main

if __name__ == "__main__":
    sys.exit(main(package=llm))
