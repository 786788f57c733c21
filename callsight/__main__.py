"""Entry point for ``python -m callsight`` and ``spark-submit``."""

from callsight.cli import main

if __name__ == "__main__":
    main()
