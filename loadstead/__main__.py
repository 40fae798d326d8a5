"""Entry point for `python -m loadstead` and `spark-submit`."""

import sys

from loadstead.cli import main

if __name__ == "__main__":
    sys.exit(main())
