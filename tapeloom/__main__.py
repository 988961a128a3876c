"""CLI entry point. Can also be passed to ``spark-submit``."""

from tapeloom.cli import main

if __name__ == "__main__":
    main()
