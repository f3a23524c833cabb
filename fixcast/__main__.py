"""CLI entry point for ``python -m fixcast`` and ``spark-submit``."""

import sys

from fixcast.cli import main

sys.exit(main())
