"""Run a corpus job by name: ``python -m reelwright.llm JOB --data DIR [job options]``."""

from reelwright.cli import main
from reelwright.llm.jobs import TOPICS

main(topics=TOPICS)
