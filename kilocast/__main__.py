"""Entry point for ``python -m kilocast`` and ``spark-submit``."""

from kilocast.cli import main

if __name__ == "__main__":
    main()
