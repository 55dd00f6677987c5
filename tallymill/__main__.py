"""Entry point for `python -m tallymill`."""

from tallymill.cli import main

raise SystemExit(main())
