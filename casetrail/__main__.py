"""CLI entry point for `python -m casetrail` and `spark-submit`."""

import sys

from casetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
