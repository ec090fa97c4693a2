"""Entry point for ``python -m bidsift`` and for ``spark-submit``."""

import sys

from bidsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
