"""Entry point for ``python -m fareline`` and for ``spark-submit``."""

from fareline.cli import main

if __name__ == "__main__":
    main()
