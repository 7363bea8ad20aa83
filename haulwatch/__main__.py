"""Entry point for ``python -m haulwatch`` and spark-submit."""

from haulwatch.cli import main

if __name__ == "__main__":
    main()
