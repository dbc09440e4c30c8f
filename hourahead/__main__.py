"""CLI entry point for `python -m hourahead` and `spark-submit`."""

from hourahead.cli import main

if __name__ == "__main__":
    main()
