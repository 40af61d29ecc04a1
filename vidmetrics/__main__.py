"""Entry point for `python -m vidmetrics` and `spark-submit`."""

import sys

from vidmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
