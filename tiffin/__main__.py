"""CLI entry point for ``python -m tiffin`` and ``spark-submit tiffin/__main__.py``."""

import sys

from tiffin.cli import main

if __name__ == "__main__":
    sys.exit(main())
