"""CLI entry point. Run with `python -m signalmill` or pass this file to spark-submit."""

from signalmill.cli import main

if __name__ == "__main__":
    main()
