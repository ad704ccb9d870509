"""Entry point for running the main job with ``python -m pricebars`` or ``spark-submit``."""

import sys

from pricebars.cli import main

if __name__ == "__main__":
    sys.exit(main())
