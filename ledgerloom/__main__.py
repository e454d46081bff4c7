"""CLI entry point for `python -m ledgerloom` and `spark-submit`."""

from ledgerloom.cli import main

raise SystemExit(main())
