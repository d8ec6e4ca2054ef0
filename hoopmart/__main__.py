"""CLI entry point for `python -m hoopmart` and `spark-submit`."""

import sys

from hoopmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
