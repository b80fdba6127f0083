"""Entry point for ``python -m swayline`` and ``spark-submit``."""

from swayline.cli import main

if __name__ == "__main__":
    main()
