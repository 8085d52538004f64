"""CLI entry point for ``python -m marquee`` and ``spark-submit``."""

import sys

from marquee.cli import main

if __name__ == "__main__":
    sys.exit(main())
