"""CLI entry point for ``python -m quakehouse`` or ``spark-submit``."""

import sys

from quakehouse.cli import main

sys.exit(main())
