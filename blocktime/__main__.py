"""CLI entry point for `python -m blocktime` and spark-submit."""

import sys

from blocktime.cli import main

if __name__ == "__main__":
    sys.exit(main())
