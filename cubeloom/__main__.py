"""Entry point for ``python -m cubeloom`` and ``spark-submit``."""

import sys

from cubeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
