"""CLI entry point for ``python -m landloom`` and ``spark-submit``."""

import sys

from landloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
