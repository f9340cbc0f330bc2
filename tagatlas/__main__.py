"""Entry point for ``python -m tagatlas`` and ``spark-submit``."""

from tagatlas.cli import main

if __name__ == "__main__":
    main()
