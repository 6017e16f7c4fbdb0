"""The command line of the text jobs: ``python -m gablemark.llm JOB DATA_DIR [options]``."""

from gablemark.cli import main
from gablemark.jobs import get_module_jobs
from gablemark.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
