"""CLI entry point: `python -m stacktide --help`."""

import sys

from stacktide.cli import main

sys.exit(main())
