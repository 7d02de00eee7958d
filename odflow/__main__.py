"""Entry point for `python -m odflow` and for `spark-submit`."""

import sys

from odflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
