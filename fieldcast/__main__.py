"""Entry point for ``python -m fieldcast`` and ``spark-submit``."""

from fieldcast.cli import main

if __name__ == "__main__":
    main()
