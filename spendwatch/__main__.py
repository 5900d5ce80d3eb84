"""Entry point for `python -m spendwatch` and `spark-submit`."""

import sys

from spendwatch.cli import main

sys.exit(main())
