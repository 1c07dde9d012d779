"""Entry point for ``python -m alsoliked`` and ``spark-submit``."""

from alsoliked.cli import main

if __name__ == "__main__":
    main()
