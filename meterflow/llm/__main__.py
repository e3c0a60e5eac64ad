"""Run a text processing job: ``python -m meterflow.llm JOB DATA_DIR``."""

import sys

from meterflow.cli import main
from meterflow.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
