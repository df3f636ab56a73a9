"""CLI entry point: `python -m holdfast --help`."""

import sys

from holdfast.cli import main

sys.exit(main())
