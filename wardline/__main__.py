"""CLI entry point for `python -m wardline` and `spark-submit`."""

from wardline.cli import main

if __name__ == "__main__":
    main()
