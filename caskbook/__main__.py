"""Entry point for ``python -m caskbook`` and ``spark-submit``."""

import sys

from caskbook.cli import main

sys.exit(main())
