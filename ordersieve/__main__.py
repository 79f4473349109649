"""Entry point for ``spark-submit`` and ``python -m ordersieve``."""

import sys

from ordersieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
