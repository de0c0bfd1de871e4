"""Entry point for ``python -m filinglake`` and ``spark-submit``."""

import sys

from filinglake.cli import main

if __name__ == "__main__":
    sys.exit(main())
