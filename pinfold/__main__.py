"""Entry point for ``python -m pinfold`` and for ``spark-submit``."""

from pinfold.cli import main

if __name__ == "__main__":
    main()
