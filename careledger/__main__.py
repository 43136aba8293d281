"""Entry point for ``python -m careledger`` and ``spark-submit``."""

import sys

from careledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
