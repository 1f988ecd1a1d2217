"""CLI entry point: `python -m barwright` or `spark-submit barwright/__main__.py`."""

import sys

from barwright.cli import main

sys.exit(main())
