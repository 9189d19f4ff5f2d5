"""Entry point for ``python -m samplekit`` and ``spark-submit``."""

import sys

from samplekit.cli import main

if __name__ == "__main__":
    sys.exit(main())
