"""CLI for the corpus jobs: ``python -m shelfrank.llm JOB DATA_DIR [options]``."""

from shelfrank.cli import main
from shelfrank.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
