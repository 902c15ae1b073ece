"""CLI entry point for the corpus jobs: ``python -m gridtally.llm <job> --data-dir <folder> --out-dir <folder>``."""

import sys

from gridtally.cli import main
from gridtally.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
