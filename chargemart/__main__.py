"""CLI entry point. Run with ``python -m chargemart`` or pass this script to ``spark-submit``."""

import sys

from chargemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
