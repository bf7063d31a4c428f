"""CLI entry point. Run `python -m tapehouse` or pass this file to spark-submit."""

import sys

from tapehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
