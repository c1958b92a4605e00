"""Entry point for ``python -m supplyloom`` and ``spark-submit``."""

import sys

from supplyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
