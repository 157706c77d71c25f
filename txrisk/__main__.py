"""CLI entry point for ``python -m txrisk`` and ``spark-submit``."""

import sys

from txrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
