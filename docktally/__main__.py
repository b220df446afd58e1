"""Entry point for ``python -m docktally`` and for ``spark-submit``."""

import sys

from docktally.cli import main

if __name__ == "__main__":
    sys.exit(main())
