"""CLI entry point for the corpus jobs: ``python -m fareline.llm <job> <data_dir> [options]``."""

from fareline.cli import main
from fareline.jobs import get_module_jobs
from fareline.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
