"""Entry point for ``python -m tierhouse`` and for spark-submit."""

from tierhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
