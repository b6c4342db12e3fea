"""Entry point for `python -m siftgate` and for spark-submit."""

import sys

from siftgate.cli import main

sys.exit(main())
