"""Command-line entry: ``python -m tidemark run JOB --input DIR --output DIR``."""

import sys

from tidemark.cli import main

sys.exit(main())
