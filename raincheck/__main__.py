"""Entry point for `python -m raincheck` and spark-submit."""

import sys

from raincheck.cli import main

sys.exit(main())
