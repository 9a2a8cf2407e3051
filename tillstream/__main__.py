"""Entry point for running the package with ``python -m tillstream`` or ``spark-submit``."""

from tillstream.cli import main

if __name__ == "__main__":
    main()
