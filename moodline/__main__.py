"""Run a query or job: ``python -m moodline module.function --data-dir DIR``."""

from moodline.cli import main

main()
