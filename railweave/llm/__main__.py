"""``python -m railweave.llm JOB --input FOLDER [--output FOLDER]``."""

from railweave.catalog import jobs_in
from railweave.cli import main
from railweave.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
