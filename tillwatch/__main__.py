"""CLI entry point. Run ``python -m tillwatch`` or pass this file to ``spark-submit``."""

import sys

from tillwatch.cli import main

sys.exit(main())
