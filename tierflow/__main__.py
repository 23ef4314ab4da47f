"""Run the CLI via `python -m tierflow` or `spark-submit tierflow/__main__.py`."""

import sys

from tierflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
