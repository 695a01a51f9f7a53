"""Entry point for ``python -m meterworks`` and ``spark-submit``."""

import sys

from meterworks.cli import main

sys.exit(main())
