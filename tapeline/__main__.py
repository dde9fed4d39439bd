"""Entry point for ``python -m tapeline`` and ``spark-submit``."""

import sys

from tapeline.cli import main

sys.exit(main())
