"""Entry point for ``python -m ordermill`` and ``spark-submit``."""

import sys

from ordermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
