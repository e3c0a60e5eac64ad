"""Run a job: ``python -m meterflow JOB DATA_DIR [options]``."""

import sys

from meterflow.cli import main

sys.exit(main())
