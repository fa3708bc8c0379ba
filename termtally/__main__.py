"""Entry point for ``python -m termtally`` and ``spark-submit``."""

import sys

from termtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
