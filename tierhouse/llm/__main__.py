"""Run a corpus job from the command line: ``python -m tierhouse.llm --help``."""

from tierhouse.cli import find_module_jobs, main
from tierhouse.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(offered=find_module_jobs(jobs)))
