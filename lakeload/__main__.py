"""Entry point for ``python -m lakeload`` and ``spark-submit``."""

import sys

from lakeload.cli import main

sys.exit(main())
