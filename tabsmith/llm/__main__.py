"""Run a corpus job from the command line."""

from tabsmith.cli import main
from tabsmith.llm import jobs

main(jobs=jobs.get_jobs())
