"""Entry point for ``python -m gridtally`` and ``spark-submit``."""

import sys

from gridtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
