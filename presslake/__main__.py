"""CLI entry point for ``python -m presslake``."""

import sys

from presslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
