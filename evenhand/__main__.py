"""Entry point for ``python -m evenhand`` and ``spark-submit``."""

from evenhand.cli import main

if __name__ == "__main__":
    main()
