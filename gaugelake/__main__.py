"""CLI entry point for ``python -m gaugelake`` and ``spark-submit``."""

import sys

from gaugelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
