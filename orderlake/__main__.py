"""Entry point for ``python -m orderlake``."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
