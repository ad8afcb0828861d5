"""Entry point for ``python -m classmill`` and for ``spark-submit``."""

import sys

from classmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
