"""Entry point for ``python -m dwellmark`` and spark-submit."""

from dwellmark.cli import main

raise SystemExit(main())
