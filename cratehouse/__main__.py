"""CLI entry point for ``python -m cratehouse``."""

import sys

from cratehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
