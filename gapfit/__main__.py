"""Entry point for ``python -m gapfit`` and for ``spark-submit``."""

from gapfit.cli import main

if __name__ == "__main__":
    main()
