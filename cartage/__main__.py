"""Entry point for ``python -m cartage`` and ``spark-submit``."""

import sys

from cartage.command import main

if __name__ == "__main__":
    sys.exit(main())
