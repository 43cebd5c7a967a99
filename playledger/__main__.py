"""CLI entry point for ``python -m playledger`` and ``spark-submit``."""

import sys

from playledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
