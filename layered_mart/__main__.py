"""Entry point for ``python -m layered_mart`` and ``spark-submit``."""

from layered_mart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
