"""Entry point for ``python -m stockflow`` and ``spark-submit``."""

import sys

from stockflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
