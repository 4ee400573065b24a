"""``python -m tillstone.llm JOB LOCATION`` runs one of the training-data jobs."""

import sys

from tillstone.cli import main
from tillstone.llm import jobs
from tillstone.registry import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
