"""Entry point for ``python -m tierflow``; this file can also be passed to ``spark-submit``."""

from tierflow.cli import main

if __name__ == "__main__":
    main()
