"""Entry point for ``python -m wakeline.llm`` and ``spark-submit``."""

import sys

from wakeline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
