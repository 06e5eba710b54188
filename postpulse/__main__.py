"""CLI entry point: ``python -m postpulse`` or ``spark-submit postpulse/__main__.py``."""

from postpulse.cli import main

if __name__ == "__main__":
    main()
