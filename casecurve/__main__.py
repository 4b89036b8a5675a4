"""Entry point for ``python -m casecurve`` and ``spark-submit``."""

from casecurve.cli import main

if __name__ == "__main__":
    main()
