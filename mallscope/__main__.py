"""Entry point for ``python -m mallscope`` and ``spark-submit``."""

from mallscope.cli import main

if __name__ == "__main__":
    main()
