"""Entry point for `python -m envpromote` and `spark-submit`."""

from envpromote.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
