"""Command-line interface for the corpus jobs: ``python -m playledger.llm JOB DATA_DIR [options]``."""

from playledger.catalog import jobs_of
from playledger.cli import main

if __name__ == "__main__":
    main(jobs=jobs_of("llm"))
