"""CLI entry point for `python -m foliograph`, also usable as the spark-submit application file."""

from foliograph.cli import main

if __name__ == "__main__":
    main()
