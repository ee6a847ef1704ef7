"""Entry point for ``python -m waymark`` and ``spark-submit``."""

import sys

from waymark.cli import main

if __name__ == "__main__":
    sys.exit(main())
