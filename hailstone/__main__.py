"""Entry point for `python -m hailstone` and `spark-submit`."""

import sys

from hailstone.cli import main

sys.exit(main())
