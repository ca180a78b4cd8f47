"""Entry point for `python -m tailrace` and spark-submit."""

import sys

from tailrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
