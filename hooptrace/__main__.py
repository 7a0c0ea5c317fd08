"""Entry point for ``python -m hooptrace`` and for ``spark-submit``."""

from hooptrace.cli import main

if __name__ == "__main__":
    main()
