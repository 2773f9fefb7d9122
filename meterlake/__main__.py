"""Entry point for `python -m meterlake` and for `spark-submit`."""

import sys

from meterlake.cli import main

sys.exit(main())
