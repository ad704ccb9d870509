"""Entry point for running a single query with ``python -m pricebars.queries``."""

import sys

from pricebars.queries.cli import main

if __name__ == "__main__":
    sys.exit(main())
